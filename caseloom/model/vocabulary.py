"""Lookup values used in the jobs' business rules. Comparisons require an exact match."""

from datetime import date

# States that close a request.
CLOSED_STATES = ("Finalizada", "Archivada")

# Interventions mart: the tracked area, start date and event names.
INTERVENTION_AREA = "Dirección de Población en Contexto de Encierro y Derechos Humanos"
INTERVENTION_CUTOFF = date(2023, 5, 2)
INTAKE_EVENT = "Carga"
REMINDER_EVENT = "Reiteratorio"
REPORT_EVENT = "Informe"
REPORT_TYPE = "Aval de traslado"

# Benefits mart: the parent areas that handle benefits, and the attribute types it reads.
BENEFIT_PARENT_AREAS = (
    "Dirección Instituto de Clasificación",
    "Dirección de asistencia y tratamiento - SPB",
)
BENEFIT_TYPE = "Tipo de beneficio"
RESULT_PREFIX = "Resultado: "
UNNAMED_BENEFIT = "N/A"
RECORD_DATE_TYPE = "Fecha del acta"
DISPATCH_DATE_TYPE = "Fecha de salida SPB"
RECORD_NUMBER_TYPE = "Número del acta"
