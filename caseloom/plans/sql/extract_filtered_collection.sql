SELECT _id, numero, estado, lugar.nombre AS lugar_nombre, updatedAt AS updatedat
FROM peticions
WHERE updatedAt >= TIMESTAMP '2024-07-01'
