"""Well jobs: tube validation at every depth, sheet wells and rejects, rebuilt wells, moves and replacements."""

import json

from pyspark.sql import functions as F

from peilnet.operators import wells as W
from peilnet.plans import wells as P
from peilnet.schemas import table_schema
from peilnet.sources.tables import read_table


def _tube(uuid, cables, **changes):
    row = {"uuid": uuid, "gmw_bro_id": "GMW000000000001", "tube_number": 1, "tube_type": "standaardbuis",
           "artesian_well_cap_present": "nee", "sediment_sump_present": "nee", "number_of_geo_ohm_cables": 0,
           "tube_top_diameter": None, "variable_diameter": None, "tube_status": "gebruiksklaar",
           "tube_top_position": 1.0, "tube_top_positioning_method": "m", "tube_packing_material": "p",
           "tube_material": "pvc", "glue": "geen", "screen_length": 1.0, "screen_protection": None,
           "sock_material": "geen", "plain_tube_part_length": 1.0, "sediment_sump_length": None,
           "geo_ohm_cables": cables}
    row.update(changes)
    return row


def test_tube_errors_carry_paths_at_every_depth(spark):
    electrode_ok = (1, "zand", "gebruiksklaar", 1.0)
    electrode_bad = (2, None, None, None)
    rows = [_tube("ok", None), _tube("missing", None, glue=None, screen_length=None),
            _tube("deep", [(1, [electrode_ok]), (None, [electrode_ok, electrode_ok, electrode_bad]), (3, None)])]
    df = spark.createDataFrame(rows, table_schema("tubes"))
    got = {r.uuid: [(e.path, e.rule) for e in r.errors] for r in P.tube_validation(df).collect()}
    assert got["ok"] == []
    assert got["missing"] == [("glue", "required"), ("screen_length", "required")]
    assert got["deep"] == [("geo_ohm_cables[1].cable_number", "required"),
                           ("geo_ohm_cables[1].electrodes[2].electrode_packing_material", "required"),
                           ("geo_ohm_cables[1].electrodes[2].electrode_status", "required")]


def test_valid_plus_rejected_is_the_input(spark, sf_small):
    checked = P.validate_records(spark, sf_small)
    assert checked.count() == read_table(spark, sf_small, "tubes").count()
    assert checked.where("valid").count() + checked.where("not valid").count() == checked.count()


def test_cable_nesting_null_versus_empty(spark):
    rows = [_tube("none", None), _tube("empty", []), _tube("bare", [(2, None), (1, [(3, "z", "s", None),
                                                                                   (1, "z", "s", 0.5)])])]
    df = spark.createDataFrame(rows, table_schema("tubes"))
    got = {r.uuid: r.c for r in df.select("uuid", W.normalise_cables(F.col("geo_ohm_cables")).alias("c")).collect()}
    assert got["none"] is None and got["empty"] is None
    assert [c.cable_number for c in got["bare"]] == [1, 2]
    assert [e.electrode_number for e in got["bare"][0].electrodes] == [1, 3]
    assert got["bare"][1].electrodes == []


def test_sheet_wells_take_the_first_row_and_order_tubes(spark, sf_small):
    wells = {r.object_id_accountable_party: r for r in P.sheet_wells(spark, sf_small, kvk="12345678").collect()}
    sheet = read_table(spark, sf_small, "well_sheet").where(F.col("putnaam").isNotNull()).orderBy("row_ord").collect()
    by_name = {}
    for row in sheet:
        by_name.setdefault(row.putnaam, []).append(row)
    assert set(wells) == set(by_name)
    for name, rows in by_name.items():
        well = wells[name]
        assert well.tube_numbers == [r.filternummer for r in rows]
        assert well.number_of_monitoring_tubes == len(rows)
        assert well.delivery_context == rows[0].kader_aanlevering
        assert well.owner == "12345678" and well.vertical_datum == "NAP" and well.offset == 0.0
        assert well.nitg_code == name[:-1]


def test_registrations_and_rejects_split_the_sheet(spark, sf_small):
    sheet = read_table(spark, sf_small, "well_sheet")
    names = sheet.where(F.col("putnaam").isNotNull()).select("putnaam").distinct().count()
    unnamed = sheet.where(F.col("putnaam").isNull()).count()
    valid = P.well_registrations(spark, sf_small).count()
    rejects = P.sheet_rejects(spark, sf_small).collect()
    assert valid + len(rejects) == names + unnamed
    for r in rejects:
        assert r.errors and [e.path for e in r.errors] == sorted(e.path for e in r.errors)
        if r.putnaam is None:
            assert "object_id_accountable_party" in [e.path for e in r.errors]


def test_rebuilt_wells_use_the_registry_id_and_count_tubes(spark, sf_small):
    wells = read_table(spark, sf_small, "wells")
    tubes = read_table(spark, sf_small, "tubes")
    rebuilt = {r.bro_id: r for r in P.assemble_wells(spark, sf_small).collect()}
    assert set(rebuilt) == {r.bro_id for r in wells.select("bro_id").distinct().collect()}
    counts = {r.gmw_bro_id: r["count"] for r in tubes.groupBy("gmw_bro_id").count().collect()}
    for bro_id, r in rebuilt.items():
        assert r.object_id_accountable_party == bro_id
        assert r.number_of_monitoring_tubes == counts.get(bro_id, 0) == len(r.tube_numbers)


def test_replacements_clear_the_code_and_set_a_correction_id(spark, sf_small):
    for r in P.well_replacements(spark, sf_small).collect():
        doc = json.loads(r.sourcedocument_data)
        assert r.nitg_code is None and doc["nitgCode"] is None
        assert r.object_id_accountable_party.startswith("Correctie_")
        assert (r.request_type, r.quality_regime, r.correction_reason) == ("replace", "IMBRO/A", "inOnderzoek")


def test_moves_strip_one_suffix_and_reject_unknown_wells(spark):
    from peilnet.plans.wells import candidates
    moves = spark.createDataFrame([("X-1-1", "GMW1", "a", "b"), ("Y-11", "GMW1", "a", "b"), ("Z-2", "GMW1", "a", "b"),
                                   ("Q-1", "ABC", "a", "b"), (None, "GMW1", "a", "b"), ("R-1", "GMW1", "a", "b"),
                                   ("R-1", "GMW1", "a", "b")], table_schema("move_sheet"))
    got = sorted(r.internal_id for r in candidates(moves).collect())
    assert got == ["R", "R", "X-1"]


def test_flat_rows_nest_like_the_stored_tubes(spark, data_root):
    tubes = read_table(spark, f"{data_root}/odd", "tubes")
    cables = tubes.select(F.col("uuid").alias("tube_uuid"), F.explode("geo_ohm_cables").alias("c")).select(
        "tube_uuid", "c.cable_number", "c.electrodes")
    electrodes = cables.select("tube_uuid", "cable_number", F.explode("electrodes").alias("e")).select(
        "tube_uuid", "cable_number", "e.*")
    rebuilt = W.nest_flat_tubes(tubes, cables.drop("electrodes"), electrodes)
    expected = {r.uuid: r.c for r in tubes.select("uuid", W.normalise_cables(F.col("geo_ohm_cables")).alias("c"))
                .collect()}
    got = {r.uuid: r.geo_ohm_cables for r in rebuilt.select("uuid", "geo_ohm_cables").collect()}
    assert got == expected
