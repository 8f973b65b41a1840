-- uses: benefits_mart
SELECT solicitud_id, pedido, tipo_resultado, resultado FROM benefits_mart
