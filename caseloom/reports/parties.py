"""Reports on the parties to a request: affected people, applicants and responsible staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import month_of
from caseloom.functions.nulls import not_null
from caseloom.marts.demographics import affected_people_from_source
from caseloom.operators.lookup import look_up
from caseloom.operators.skew import salted_join
from caseloom.plans.requests import with_department
from caseloom.sources.collections import Source
from caseloom.sources.tables import Warehouse

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14


def _intake_year() -> Column:
    return F.year("fechaIngreso").alias("intake_year")


def cube_people(people: DataFrame, requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Count linked people and distinct requests for all 16 grouping sets of four dimensions.

    A request has one area and one year, so distinct request counts are additive across those two.
    Only age band and gender need a distinct count, which expands shuffled rows 4x instead of 16x.
    """

    def build_grouping_sets(
        fixed_cols: list[str], first: str, second: str
    ) -> list[list[str]]:
        return [
            [*fixed_cols, first, second],
            [*fixed_cols, first],
            [*fixed_cols, second],
            fixed_cols,
        ]

    request_dims = look_up(requests, "area", areas, {"area": "nombre"})
    request_dims = request_dims.select(
        F.col("_id").alias("solicitud_id"), "area", _intake_year()
    )
    people_counts = people.groupBy("solicitud_id", "rango_etario", "genero").count()

    grouping_sets = build_grouping_sets(
        ["area", "intake_year"], "rango_etario", "genero"
    )
    partial_cube = people_counts.join(request_dims, "solicitud_id").groupingSets(
        grouping_sets, *grouping_sets[0]
    )
    partial_cube = partial_cube.agg(
        (F.grouping_id() * 4).alias("left_out"),
        F.sum("count").alias("people"),
        F.count_distinct("solicitud_id").alias("requests"),
    )
    grouping_sets = build_grouping_sets(
        ["left_out", "rango_etario", "genero"], "area", "intake_year"
    )
    cube = partial_cube.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (F.col("left_out") + F.grouping_id()).cast("int").alias("rolled_up"),
        F.sum("people").alias("people"),
        F.sum("requests").alias("requests"),
    )
    return cube.select("rolled_up", *grouping_sets[0][1:], "people", "requests")


def count_by_department(
    requests: DataFrame, applicants: DataFrame, legal_entities: DataFrame
) -> DataFrame:
    """Count requests filed on behalf of a legal entity, per judicial department and year.

    Requests are pre-aggregated by applicant and year, so high-volume applicants do not skew the join.
    """
    request_counts = requests.groupBy(
        F.col("solicitante").alias("_id"), _intake_year()
    ).count()
    departments = with_department(legal_entities).select(
        F.col("_id").alias("entidadJuridicaId"), "departamento_judicial"
    )
    applicant_entities = applicants.select("_id", "entidadJuridicaId")
    return (
        request_counts.join(
            salted_join(applicant_entities, departments, "entidadJuridicaId"), "_id"
        )
        .groupBy("departamento_judicial", "intake_year")
        .agg(
            F.sum("count").alias("requests"),
            F.count("*").alias("applicants"),
            F.count_distinct("entidadJuridicaId").alias("entities"),
        )
    )


def count_mentions(
    requests: DataFrame, people: DataFrame, corps: DataFrame, institutions: DataFrame
) -> DataFrame:
    """Count staff mentions and people mentioned more than once, per institution and year."""
    corps = look_up(corps, "institucion_id", institutions, {"institucion": "nombre"})
    staff = look_up(people, "agrupamiento", corps, {"institucion": "institucion"})
    staff = staff.select(F.col("_id").alias("person"), "institucion", "enActividad")
    person_id = F.explode(F.array_distinct("responsables")).alias("person")
    mentions = salted_join(
        requests.select("_id", _intake_year(), person_id), staff, "person"
    )

    group_cols = ["institucion", "intake_year"]
    counts = mentions.groupingSets(
        [[*group_cols, "person"], [*group_cols, "_id"]], *group_cols, "person", "_id"
    )
    counts = counts.agg(
        F.count("*").alias("times"), F.bool_or("enActividad").alias("active")
    )
    is_person_row = F.col("person").isNotNull()
    is_repeat = is_person_row & (F.col("times") > 1)
    return counts.groupBy(group_cols).agg(
        F.sum(F.when(is_person_row, F.col("times"))).alias("mentions"),
        F.count("_id").alias("requests"),
        F.count("person").alias("people"),
        F.count_if(is_repeat).alias("repeat_people"),
        F.count_if(is_repeat & F.col("active")).alias("repeat_people_active"),
    )


def sketch_people(requests: DataFrame) -> DataFrame:
    """Build a mention count and HyperLogLog sketch of affected person ids per area and month."""
    mentions = requests.filter(not_null("fechaIngreso")).select(
        F.col("area").alias("area_id"),
        month_of("fechaIngreso").alias("month_start"),
        F.explode("afectadas").alias("person"),
    )
    return (
        mentions.filter(F.col("person") != "")
        .groupBy("area_id", "month_start")
        .agg(
            F.count("*").alias("mentions"),
            F.hll_sketch_agg("person", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_people(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct people per area and month, per area and overall."""
    level = F.grouping_id()
    grain = F.when(level == 0, "area_month").when(level == 1, "area").otherwise("total")
    estimates = sketches.rollup("area_id", "month_start").agg(
        grain.alias("grain"),
        F.sum("mentions").alias("mentions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"),
    )
    return estimates.select("grain", "area_id", "month_start", "mentions", "people")


def demographics_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report people and request counts cubed by age band, gender, area and intake year."""
    source = Source(spark, source_dir)
    people = affected_people_from_source(source)
    return cube_people(people, source.read("peticions"), source.read("areas"))


def requests_by_judicial_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the number of requests filed per judicial department and year."""
    read = Source(spark, source_dir).read
    return count_by_department(
        read("peticions"), read("solicitantes"), read("entidadjuridicas")
    )


def institution_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how often each institution's staff are named as responsible, with repeat counts."""
    read = Source(spark, source_dir).read
    staff = read("personaresponsables")
    return count_mentions(
        read("peticions"), staff, read("agrupamientos"), read("institucions")
    )


def approx_people_served(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store sketches per area and month, then estimate distinct people served at three grains."""
    sketches = sketch_people(Source(spark, source_dir).read("peticions"))
    return estimate_people(
        Warehouse.scratch(spark).table("personas_atendidas").replace(sketches)
    )
