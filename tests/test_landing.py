"""Landed JSON lines: typing, quarantine, drift and page unwrapping on made-up lines."""

import datetime as dt

from pyspark.sql import types as T

from storehouse.sources import landing

# Made-up landing lines for the test.
GOOD = ('{"order_id": "o1", "user_id": 7, "order_date": "2025-01-04T02:00:00+00:00", "currency": "EUR", '
        '"total_amount_local": "30.00", "total_amount_usd": 32.61, "discount_amount": 0, "payment_method": "card", '
        '"order_status": "completed", "source": "s", "ingestion_ts": "2025-01-05T02:00:00.123456"}')
SHIFTED = ('{"order_id": "o2", "order_date": "2025-01-04T01:30:00-05:30", "ingestion_ts": "2025-01-05 02:00:00", '
           '"coupon_code": null, "user_id": null}')
TRUNCATED = '{"order_id": "o3", "user_id": 7, "total_amount'
BAD_NUMBER = '{"order_id": "o4", "user_id": "seven"}'
NOT_OBJECT = '["o5"]'
LINES = [GOOD, SHIFTED, "   ", "", TRUNCATED, BAD_NUMBER, NOT_OBJECT, GOOD]


def _lines(spark):
    rows = [("orders", dt.date(2025, 1, 4), "orders/dt=2025-01-04/orders-00000.json", i + 1, line)
            for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "entity string, dt date, file_path string, line_no long, line string")


def test_typed_rows_and_quarantine_account_for_every_non_blank_line(spark):
    lines = _lines(spark)
    good = landing.read_landing(lines, "orders").collect()
    bad = landing.quarantine(lines, ("orders",)).collect()
    assert len(good) + len(bad) == 6
    assert sorted(r.line_no for r in bad) == [5, 6, 7]
    first = [r for r in good if r.order_id == "o1"][0]
    assert first.total_amount_local == 30.0 and first.user_id == 7
    assert first.order_date == dt.datetime(2025, 1, 4, 2, 0)
    assert first.ingestion_ts == dt.datetime(2025, 1, 5, 2, 0, 0, 123456)
    shifted = [r for r in good if r.order_id == "o2"][0]
    assert shifted.order_date == dt.datetime(2025, 1, 4, 7, 0)
    assert shifted.user_id is None


def test_drift_reports_extra_and_missing_fields(spark):
    drift = {(r.field_name, r.kind): r.lines for r in landing.schema_drift(_lines(spark), ("orders",)).collect()}
    assert drift[("coupon_code", "extra")] == 1
    assert drift[("currency", "missing")] == 1
    assert ("user_id", "missing") not in drift


def test_user_pages_keep_postal_code_text(spark):
    # Made-up API page for the test.
    page = ('{"users": [{"id": "1", "firstName": "Ana", "age": 30, "birthDate": "1995-02-03", '
            '"address": {"postalCode": "02912"}}, {"id": 2}], "total": 2, "skip": 0, "limit": 100}')
    df = spark.createDataFrame([("users_api", dt.date(2025, 1, 4), "p", 1, page)],
                               "entity string, dt date, file_path string, line_no long, line string")
    rows = sorted(landing.unwrap_user_pages(df).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2]
    assert rows[0].postal_code == "02912" and rows[0].birthDate == dt.date(1995, 2, 3)
    assert rows[1].firstName is None


def test_ndjson_round_trip_keeps_nulls_micros_and_unicode(spark, tmp_path):
    lines = _lines(spark)
    orders = landing.read_landing(lines, "orders")
    path = landing.write_landing(orders, str(tmp_path), "orders", dt.date(2025, 1, 4))
    back = landing.read_landed_json(spark, path)
    from tests.compare import spark_rows
    assert spark_rows(back) == spark_rows(orders)


def test_conformed_api_pages_equal_the_latest_extracts(spark):
    from storehouse.plans.models import Bronze
    from storehouse.sources.bronze import read_table
    from storehouse.sources.schemas import PRODUCT_RECORD_SCHEMA, USER_RECORD_SCHEMA
    from tests.compare import data_dir, spark_rows

    folder = data_dir("sf0.01")
    lines = read_table(spark, folder, "landing_lines")
    bronze = Bronze.read(spark, folder)
    cases = [
        ("users_api", "users", USER_RECORD_SCHEMA, bronze.users(),
         ["id", "firstName", "lastName", "email", "phone", "gender", "age", "birthDate", "role", "address"]),
        ("products_api", "products", PRODUCT_RECORD_SCHEMA, bronze.products(),
         ["id", "title", "category", "brand", "price", "discountPercentage", "rating", "stock", "tags"]),
    ]
    for entity, field, record, extract, carried in cases:
        got = landing.api_records(lines, entity, field, record)
        assert got.columns == record.fieldNames()
        assert spark_rows(got.select(*carried).dropDuplicates()) == spark_rows(extract.select(*carried).dropDuplicates())


def test_conform_reads_quoted_numbers_in_nested_fields(spark):
    # Made-up API page for the test: numbers sent as strings at every depth.
    page = ('{"users": [{"id": "5", "age": "41", "height": "170.5", '
            '"address": {"postalCode": "02912", "coordinates": {"lat": "1.5", "lng": -2}}}]}')
    df = spark.createDataFrame([("users_api", dt.date(2025, 1, 4), "p", 1, page)],
                               "entity string, dt date, file_path string, line_no long, line string")
    from storehouse.sources.schemas import USER_RECORD_SCHEMA
    row = landing.api_records(df, "users_api", "users", USER_RECORD_SCHEMA).collect()[0]
    assert (row.id, row.age, row.height) == (5, 41, 170.5)
    assert row.address.postalCode == "02912" and row.address.coordinates.lat == 1.5
    assert row.address.coordinates.lng == -2.0 and row.hair is None


def test_only_one_whole_json_object_is_a_record(spark):
    # Made-up lines: what follows a first object, or surrounds it, decides.
    good = ['{"order_id": "a"}', '\t {"order_id": "a"} \r', '{"order_id": "a", "x": {"y": [1, {}]}}', '{"order_id": "]}"}']
    bad = ['{"order_id": "a"} {"order_id": "b"}', '{"order_id": "a"} junk }', '{"order_id": "a"}, {"order_id": "b"}', '{"order_id": "a"}]',
           '{"order_id": "a"}, "x": 1', "{'order_id': 'a'}", '{"order_id": "a"', '[{"order_id": "a"}]', '"a"', "null", '{"user_id": NaN}',
           '{"total_amount_usd": "1.5d"}', '{"total_amount_usd": "NaN"}', '{"user_id": "1.5"}', '{"order_date": "2025-01-04 02:00 Europe/Paris"}']
    rows = [("orders", dt.date(2025, 1, 4), "f", i, line) for i, line in enumerate(good + bad)]
    lines = spark.createDataFrame(rows, "entity string, dt date, file_path string, line_no long, line string")
    assert {r.line_no for r in landing.quarantine(lines, ("orders",)).collect()} == set(range(len(good), len(rows)))
    assert landing.read_landing(lines, "orders").count() == len(good)
    assert landing.infer_schemas(lines.where(f"line_no < {len(good)} or line_no = {len(rows) - 8}"))["orders"].fieldNames() == ["order_id", "x"]


def test_inferred_types_equal_those_of_the_json_reader(spark, tmp_path):
    texts = ['{"a b": 1, "c": 1, "d": null, "e": [], "f": [1, 2.5], "g": {"x`y": true}, "h": 1, "i": 12345678901234567890123, "k": 1.5e300}',
             '{"c": "x", "e": [{"q": 1}], "h": 2.5, "o:b": 2, "É": 1, "select": [[0.25]]}', '{"OBJECT<": {"VOID": "DECIMAL(1,2)"}, "VARIANT": {"OBJECT": 1}}']
    (tmp_path / "lines.json").write_text("\n".join(texts))
    rows = [("orders", text) for text in [*texts, "{} {}", "[1]", '{"cut": ', "", None]] + [("users_api", "7"), ("products_api", '{"none": {}}')]
    found = landing.infer_schemas(spark.createDataFrame(rows, "entity string, line string"))
    want = spark.read.option("prefersDecimal", "false").json(str(tmp_path / "lines.json")).schema
    assert found == {"orders": want, "users_api": T.StructType(), "products_api": T.StructType().add("none", "string")}
    assert landing.infer_schemas(spark.createDataFrame([], "entity string, line string")) == {}


def test_offsets_become_utc(spark):
    from pyspark.sql import functions as F

    from storehouse.functions.calendar import parse_iso_utc
    cases = {"2025-01-04T02:00:00+05": dt.datetime(2025, 1, 3, 21), "2025-01-04 02:00:00.1234567Z": dt.datetime(2025, 1, 4, 2, 0, 0, 123456),
             "2025-01-04T02:00-0530": dt.datetime(2025, 1, 4, 7, 30), "2025-01-04": dt.datetime(2025, 1, 4), "2025-01-04T02:00:00 +01:00": dt.datetime(2025, 1, 4, 1),
             "2025-01-04T02:00:00+25:00": None, "2025-01-04 02:00 CET": None, "2025-13-04": None, "2025-01-04+05": None, "02:00": None, "": None}
    frame = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.u for r in frame.select("t", parse_iso_utc(F.col("t")).alias("u")).collect()} == cases


def test_an_empty_day_replaces_the_files_of_that_day(spark, tmp_path):
    orders = landing.read_landing(_lines(spark), "orders")
    other = landing.write_landing(orders, str(tmp_path), "orders", "2025-01-03")
    for rows in (orders, orders.limit(0)):
        path = landing.write_landing(rows, str(tmp_path), "orders", "2025-01-04")
        assert landing.read_landed_json(spark, path).count() == rows.count()
    assert landing.read_landed_json(spark, other).count() == orders.count()


def test_an_incomplete_extract_leaves_the_table_as_it_is(spark, tmp_path):
    from storehouse.sources.loads import ingest_day
    from storehouse.sources.warehouse import Warehouse

    # Made-up API pages: the second day's second page is cut off, the third day's holds an unreadable age.
    page = lambda *ids: '{"users": [' + ", ".join(f'{{"id": {i}, "age": "{i}"}}' for i in ids) + '], "total": 3}'
    days = {4: [page(1, 2), page(3)], 5: [page(1), page(2)[:-20]], 6: [page(9).replace('"9"', '"nine"')], 7: ["  "], 8: [page(7)], 9: [page()]}
    rows = [("users_api", dt.date(2025, 1, d), f"f{d}", i, line) for d, lines in days.items() for i, line in enumerate(lines)]
    rows += [("orders", dt.date(2025, 1, 4), "o", i, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "entity string, dt date, file_path string, line_no long, line string")
    wh, want = Warehouse(spark, str(tmp_path)), {4: (3, 3, 0, {1, 2, 3}), 5: (2, 0, 2, {1, 2, 3}), 6: (1, 0, 1, {1, 2, 3}),
                                                 7: (0, 0, 0, {1, 2, 3}), 8: (1, 1, 0, {7}), 9: (0, 0, 0, set())}
    for day, (read, loaded, rejected, ids) in want.items():
        report = {r.entity: r for r in ingest_day(wh, lines, dt.date(2025, 1, day), dt.datetime(2025, 1, day + 1, 2)).collect()}
        assert tuple(report["users"])[1:4] == (read, loaded, rejected)
        assert {r.id for r in wh.read("bronze", "users").collect()} == ids
        if day == 4:
            assert tuple(report["orders"])[1:4] == (6, 3, 3)
    assert {(r.file_path, r.line_no) for r in wh.read("quarantine", "users_api").collect()} == {("f5", 1), ("f6", 0)}


def test_files_read_like_stored_lines(spark, tmp_path):
    from storehouse.sources.landing_files import deliver_landing, read_landing_lines
    from storehouse.sources.warehouse import Warehouse

    # Made-up files: names with odd characters, a carriage return within a line, blank lines, and one file of many splits.
    many = [GOOD if i % 7 else TRUNCATED if i % 2 else " " for i in range(3000)]
    files = {"orders/dt=2025-01-04/a b+c%25é.json": LINES, "orders/dt=2025-01-05/many.json": many, "orders/dt=2025-01-05/blank.json": ["", " "],
             "users_api/dt=2025-01-04/u.json": ['{"users": [{"id": 1}, {"id": "2"}]}', '{"users": [{"id": "x"}]}', '{"users": []\r}'],
             "order_items/dt=2025-01-04/i.json": ['{"order_item_id": "i"}'], "orders/stray.json": LINES}
    for name, lines in files.items():
        path = tmp_path / "land" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(("\n".join(lines) + "\n").encode())
    del files["orders/stray.json"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        lines = read_landing_lines(spark, str(tmp_path / "land"), str(tmp_path / "lines"))
        assert spark.read.parquet(str(tmp_path / "lines")).where("file_path like '%many%'").select("split").distinct().count() > 20
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert {(r.entity, str(r.dt), r.file_path, r.line_no, r.line) for r in lines.collect()} == {
        (name.split("/")[0], name.split("/")[1][3:], name, number, line) for name, texts in files.items() for number, line in enumerate(texts, 1)}

    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    found = {r.file_path.split("/")[-1]: (r.records_read, r.rejected_lines) for r in deliver_landing(wh, lines).collect()}
    assert found == {"a b+c%25é.json": (3, [5, 6, 7]), "blank.json": (0, []), "u.json": (2, [2]), "i.json": (1, []),
                     "many.json": (sum(line == GOOD for line in many), [i for i, line in enumerate(many, 1) if line == TRUNCATED])}
    assert {r.id for r in wh.read("bronze", "users").collect()} == {1, 2} and wh.read("bronze", "order_items").count() == 1
    assert {(r.line_no, r.line) for r in wh.read("quarantine", "users_api").collect()} == {(2, files["users_api/dt=2025-01-04/u.json"][1])}
