"""Well operators: sheet rows to tubes and wells, nesting of cables and electrodes, construction documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peilnet.functions.text import date_part, decimal_text
from peilnet.operators.validation import element_errors, errors_column, required_fields
from peilnet.schemas import CABLE_DDL, ELECTRODE_DDL, ddl_type

MINIMUM_LENGTH = 0.5
DATUM = "NAP"

TUBE_DDL = (
    "tube_number bigint, tube_type string, artesian_well_cap_present string, sediment_sump_present string, "
    "number_of_geo_ohm_cables bigint, tube_top_diameter bigint, variable_diameter string, tube_status string, "
    "tube_top_position double, tube_top_positioning_method string, tube_packing_material string, "
    "tube_material string, glue string, screen_length double, screen_protection string, sock_material string, "
    f"plain_tube_part_length double, sediment_sump_length double, geo_ohm_cables array<{CABLE_DDL}>")
CONSTRUCTION_DDL = (
    "object_id_accountable_party string, delivery_context string, construction_standard string, "
    "initial_function string, nitg_code string, number_of_monitoring_tubes bigint, ground_level_stable string, "
    "well_stability string, owner string, maintenance_responsible_party string, well_head_protector string, "
    "well_construction_date string, delivered_location string, horizontal_positioning_method string, "
    "local_vertical_reference_point string, offset double, vertical_datum string, ground_level_position double, "
    f"ground_level_positioning_method string, monitoring_tubes array<struct<{TUBE_DDL}>>, "
    "date_to_be_corrected string")
TUBE_FIELDS = [part.split(" ")[0] for part in TUBE_DDL.split(", ")]
WELL_FIELDS = ["object_id_accountable_party", "delivery_context", "construction_standard", "initial_function",
               "nitg_code", "number_of_monitoring_tubes", "ground_level_stable", "well_stability", "owner",
               "maintenance_responsible_party", "well_head_protector", "well_construction_date",
               "delivered_location", "horizontal_positioning_method", "local_vertical_reference_point", "offset",
               "vertical_datum", "ground_level_position", "ground_level_positioning_method",
               "date_to_be_corrected"]

# Required fields of the records, as the registry's construction model states them.
CONSTRUCTION_REQUIRED = ["object_id_accountable_party", "delivery_context", "construction_standard",
                         "initial_function", "nitg_code", "number_of_monitoring_tubes", "ground_level_stable",
                         "well_head_protector", "well_construction_date", "delivered_location",
                         "horizontal_positioning_method", "local_vertical_reference_point", "offset",
                         "vertical_datum", "ground_level_positioning_method", "monitoring_tubes"]
TUBE_REQUIRED = ["tube_number", "tube_type", "artesian_well_cap_present", "sediment_sump_present", "tube_status", "tube_top_position", "tube_top_positioning_method",
                 "tube_packing_material", "tube_material", "glue", "screen_length", "sock_material",
                 "plain_tube_part_length"]
CABLE_REQUIRED = ["cable_number"]
ELECTRODE_REQUIRED = ["electrode_number", "electrode_packing_material", "electrode_status"]

# Sheet tube columns (lower-case sheet headers) and the tube fields they fill, in that order.
SHEET_TUBE_COLUMNS = [
    ("filternummer", "tube_number"), ("buis_type", "tube_type"), ("drukdop", "artesian_well_cap_present"),
    ("voorzien_van_zandvang", "sediment_sump_present"), ("diameter_bovenkantbuis_mm", "tube_top_diameter"),
    ("variabele_diameter", "variable_diameter"), ("buis_status", "tube_status"),
    ("positie_bovenkantbuis_m_nap", "tube_top_position"),
    ("methode_positiebepaling_bovenkantbuis", "tube_top_positioning_method"),
    ("aanvulmateriaal_buis", "tube_packing_material"), ("materiaal_peilbuis", "tube_material"),
    ("lijm", "glue"), ("kousmateriaal", "sock_material")]
# Sheet well columns and the well fields they fill.
SHEET_WELL_COLUMNS = [
    ("kader_aanlevering", "delivery_context"), ("kwaliteitsnorminrichting", "construction_standard"),
    ("initiele_functie", "initial_function"), ("maaiveld_stabiel", "ground_level_stable"),
    ("putstabiliteit", "well_stability"), ("beschermconstructie", "well_head_protector"),
    ("methode_coordinatenbepaling", "horizontal_positioning_method"),
    ("maaiveldpositie_m_nap", "ground_level_position"),
    ("methode_maaiveldpositiebepaling", "ground_level_positioning_method")]


def at_least(length: Column, minimum: float = MINIMUM_LENGTH) -> Column:
    """The greater of a length and the minimum; a null length stays null."""
    return F.when(length.isNotNull(), F.greatest(length, F.lit(minimum)))


def sheet_tube_columns() -> list[Column]:
    """Tube fields from one sheet row: minimum lengths applied, a zero sump is none, no cables."""
    mapped = {field: F.col(src) for src, field in SHEET_TUBE_COLUMNS}
    mapped["number_of_geo_ohm_cables"] = F.lit(0).cast("long")
    mapped["screen_length"] = at_least(F.col("filterlengte_m"))
    mapped["plain_tube_part_length"] = at_least(F.col("lengte_stijgbuisdeel_m"))
    mapped["sediment_sump_length"] = F.nullif(F.col("zandvanglengte_m"), F.lit(0.0))
    mapped["screen_protection"] = F.lit(None).cast("string")
    mapped["geo_ohm_cables"] = F.lit(None).cast(f"array<{CABLE_DDL}>")
    tube_type = ddl_type(TUBE_DDL)
    return [mapped[f].cast(tube_type[f].dataType).alias(f) for f in TUBE_FIELDS]


def construction_date_text(value: Column) -> Column:
    """Construction date text: null becomes empty, a datetime keeps its date part, other text passes."""
    return F.coalesce(date_part(value), F.lit(""))


def nitg_code(name: Column) -> Column:
    """The NITG code of a sheet well: its name without the last character."""
    return F.substring(name, F.lit(1), F.length(name) - 1)


def delivered_location(x: Column, y: Column) -> Column:
    """``"x y"`` as plain decimals; empty when either coordinate is missing or zero."""
    ok = x.isNotNull() & y.isNotNull() & (x != 0) & (y != 0)
    return F.when(ok, F.concat(decimal_text(x), F.lit(" "), decimal_text(y))).otherwise(F.lit(""))


def sheet_wells(sheet: DataFrame, kvk: str) -> DataFrame:
    """Sheet rows grouped into wells by exact ``putnaam``: well fields from the lowest ``row_ord``, one tube
    per row in ``row_ord`` order. Rows without a name are left out."""
    first_fields = [F.col(src).alias(field) for src, field in SHEET_WELL_COLUMNS]
    first = F.struct(F.col("row_ord"), *first_fields, F.col("inrichtingsdatum"), F.col("x_coordinaat_rd"),
                     F.col("y_coordinaat_rd"))
    tube = F.struct(F.col("row_ord"), F.struct(*sheet_tube_columns()).alias("tube"))
    grouped = (sheet.where(F.col("putnaam").isNotNull()).groupBy("putnaam")
               .agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("number_of_monitoring_tubes"),
                    F.array_sort(F.collect_list(tube)).alias("_tubes")))
    return grouped.select(
        F.col("putnaam").alias("object_id_accountable_party"), nitg_code(F.col("putnaam")).alias("nitg_code"),
        *[F.col(f"_first.{field}").alias(field) for _, field in SHEET_WELL_COLUMNS],
        construction_date_text(F.col("_first.inrichtingsdatum")).alias("well_construction_date"),
        delivered_location(F.col("_first.x_coordinaat_rd"), F.col("_first.y_coordinaat_rd"))
        .alias("delivered_location"),
        F.lit(kvk).alias("owner"), F.lit(DATUM).alias("local_vertical_reference_point"),
        F.lit(DATUM).alias("vertical_datum"), F.lit(0.0).alias("offset"), "number_of_monitoring_tubes",
        F.col("_first.row_ord").alias("first_row_ord"),
        F.transform("_tubes", lambda t: t.getField("tube")).alias("monitoring_tubes"))


def normalise_cables(cables: Column) -> Column:
    """No cables (null or empty) is null; cables sorted by number, each with electrodes sorted, null as []."""
    fixed = F.transform(F.array_sort(cables), lambda c: F.struct(
        c.getField("cable_number").alias("cable_number"),
        F.coalesce(F.array_sort(c.getField("electrodes")), F.array().cast(f"array<{ELECTRODE_DDL}>"))
        .alias("electrodes")))
    return F.when(cables.isNotNull() & (F.size(cables) > 0), fixed).cast(f"array<{CABLE_DDL}>")


def tube_record(tubes: DataFrame) -> Column:
    """A tube row as a ``MonitoringTube`` struct with normalised cables."""
    fields = [F.col(f) if f != "geo_ohm_cables" else normalise_cables(F.col(f)).alias(f) for f in TUBE_FIELDS]
    return F.struct(*fields).cast(ddl_type(TUBE_DDL))


def assemble_wells(wells: DataFrame, tubes: DataFrame) -> DataFrame:
    """Each registered well (first record per ``bro_id``) rebuilt with its tubes ordered by number then uuid.

    The object id becomes the ``bro_id``; a well without tubes gets ``[]`` and a count of 0. A tube record
    landed twice counts once.
    """
    first = first_records(wells)
    tubes = tubes.dropDuplicates()
    nested = (tubes.groupBy("gmw_bro_id")
              .agg(F.array_sort(F.collect_list(F.struct("tube_number", "uuid", tube_record(tubes).alias("t"))))
                   .alias("_tubes")))
    joined = first.join(nested, first["bro_id"] == nested["gmw_bro_id"], "left")
    tube_list = F.coalesce(F.transform("_tubes", lambda x: x.getField("t")),
                           F.array().cast(f"array<struct<{TUBE_DDL}>>"))
    return joined.select(
        "bro_id", "uuid", "row_ord",
        *[F.col("bro_id").alias(f) if f == "object_id_accountable_party"
          else F.size(tube_list).cast("long").alias(f) if f == "number_of_monitoring_tubes"
          else F.lit(None).cast("string").alias(f) if f == "date_to_be_corrected"
          else F.col(f) for f in WELL_FIELDS],
        tube_list.alias("monitoring_tubes"))


def first_records(wells: DataFrame) -> DataFrame:
    """The first record per ``bro_id`` by landing order (lowest ``row_ord``)."""
    w = Window.partitionBy("bro_id").orderBy("row_ord")
    return wells.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def construction_document(df: DataFrame) -> Column:
    """The ``GMWConstruction`` struct of a frame that holds the well fields and ``monitoring_tubes``."""
    present = set(df.columns)
    construction = ddl_type(CONSTRUCTION_DDL)
    fields = [F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
              for f in construction.fields]
    return F.struct(*fields).cast(construction)


def electrode_errors(electrodes: Column, base: Column):
    return element_errors(electrodes, base, lambda e, p: required_fields(e, ELECTRODE_REQUIRED, p))


def cable_errors(cables: Column, base: Column):
    return element_errors(cables, base, lambda c, p: required_fields(c, CABLE_REQUIRED, p) + [
        electrode_errors(c.getField("electrodes"), F.concat(p, F.lit("electrodes")))])


def tube_errors(tube: Column, base: Column | None = None) -> list:
    """Errors of one tube at every depth; paths relative to ``base``."""
    head = F.lit("") if base is None else base
    return required_fields(tube, TUBE_REQUIRED, head) + [
        cable_errors(tube.getField("geo_ohm_cables"), F.concat(head, F.lit("geo_ohm_cables")))]


def construction_errors(doc: Column) -> Column:
    """Errors of a construction document: well fields, then every tube, cable and electrode."""
    singles = required_fields(doc, CONSTRUCTION_REQUIRED)
    nested = element_errors(doc.getField("monitoring_tubes"), "monitoring_tubes", lambda t, p: tube_errors(t, p))
    return errors_column(*singles, nested)



def nest_flat_tubes(tubes: DataFrame, cables: DataFrame, electrodes: DataFrame) -> DataFrame:
    """Nest flat rows: electrodes ``(tube_uuid, cable_number, electrode fields)`` into cables
    ``(tube_uuid, cable_number)``, cables into tubes (``uuid``), each level ordered by number.

    A tube without cables gets null; a cable without electrodes gets ``[]``. Each level is one ordered
    aggregation and one left join, so no level is ever gathered beyond one parent.
    """
    key = ["tube_uuid", "cable_number"]
    per_cable = electrodes.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(
        "electrode_number", "electrode_packing_material", "electrode_status", "electrode_position")))
        .alias("electrodes"))
    filled = cables.select(*key).join(per_cable, key, "left").select(
        *key, F.coalesce("electrodes", F.array().cast(f"array<{ELECTRODE_DDL}>")).alias("electrodes"))
    per_tube = filled.groupBy("tube_uuid").agg(
        F.array_sort(F.collect_list(F.struct("cable_number", "electrodes"))).alias("geo_ohm_cables"))
    base = tubes.drop("geo_ohm_cables") if "geo_ohm_cables" in tubes.columns else tubes
    return (base.join(per_tube, base["uuid"] == per_tube["tube_uuid"], "left").drop("tube_uuid")
            .withColumn("geo_ohm_cables", F.col("geo_ohm_cables").cast(f"array<{CABLE_DDL}>")))
