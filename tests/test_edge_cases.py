"""Hand-computed cases the generated tables do not reach: tied winners, a
half-cent incentive, a NULL last name, reordered and extra columns, missing
columns, header-only and zero-byte files. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import audit, conform, enrich, marts, metrics
from tillroll.sources.tables import Dimensions, LandingZone

HEADER = "customer_id,store_id,product_name,sales_date,sales_person_id,price,quantity,total_cost"
FILES = {
    "/z/a_exact.csv": [
        HEADER,
        "1,100,rice,2024-01-05,1,50,2,100",
        "1,100,rice,2024-01-05,1,50,2,100",
        "1,100,flour,2024-01-05,3,20,1,20",
        "2,100,oil,2024-01-31 00:00:00,2,100,2,200",
    ],
    "/z/b_reordered.csv": [
        "total_cost,quantity,price,sales_person_id,sales_date,product_name,store_id,customer_id\r",
        "28.5,19,1.5,1,2024-01-20,soap,101,1\r",
    ],
    "/z/c_extra.csv": [
        HEADER + ",payment_mode,coupon",
        '2,100,"flour, fine",2024-02-01,3,20,3,60,cash,NEW10',
        "99,100,oil,2024-02-02,1,100,9,900,card,",
        "2,999,oil,2024-02-03,1,100,1,100,,",
        "2,100,oil,2024-02-04,,100,5,500,,X1",
    ],
    "/z/d_missing.csv": [HEADER.replace("store_id,", ""), "1,rice,2024-01-05,1,50,2,100"],
    "/z/e_mixed.csv": [HEADER.replace("store_id,", "") + ",payment_mode"],
    "/z/f_header_only.csv": [HEADER],
    "/z/g_blank.csv": [HEADER + ","],
    "/z/H.CSV": [HEADER],
    "/z/notes.txt": ["hello"],
}


@pytest.fixture(scope="module")
def fixture(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    files = [(p, t, sum(len(x.encode()) + 1 for x in lines)) for p, lines in FILES.items()]
    files.append(("/z/zero.csv", t, 0))
    lines = [(p, i, x) for p, ls in FILES.items() for i, x in enumerate(ls)]
    zone = LandingZone(
        spark.createDataFrame(files, "path string, modification_time timestamp, length bigint"),
        spark.createDataFrame(lines, "path string, line_no bigint, line string"),
    )
    dims = Dimensions(
        shoppers=spark.createDataFrame(
            [(1, "Ann", "Lee", "1 Road", "111", "555"), (2, "Bo", "Chan", "2 Road", "222", None)],
            "customer_id bigint, first_name string, last_name string, address string, "
            "pincode string, phone_number string",
        ),
        stores=spark.createDataFrame(
            [(100, "Main St", "Mgr A"), (101, "High St", "Mgr B")],
            "id bigint, address string, store_manager_name string",
        ),
        staff=spark.createDataFrame(
            [
                (1, "Ira", "Sen", None, "Y", "a1", "p1"),
                (2, "Jo", "Park", 1, "N", "a2", "p2"),
                (3, "Kim", None, 1, "N", "a3", "p3"),
            ],
            "id bigint, first_name string, last_name string, manager_id bigint, "
            "is_manager string, address string, pincode string",
        ),
    )
    return zone, dims


def test_verdicts(fixture):
    zone, _ = fixture
    got = {r.path: (r.verdict, r.missing, r.extra) for r in audit.schema_audit(zone).collect()}
    assert got["/z/a_exact.csv"] == ("ok", [], [])
    assert got["/z/b_reordered.csv"] == ("ok", [], [])
    assert got["/z/c_extra.csv"] == ("ok", [], ["payment_mode", "coupon"])
    assert got["/z/d_missing.csv"] == ("missing_columns", ["store_id"], [])
    assert got["/z/e_mixed.csv"] == ("missing_columns", ["store_id"], ["payment_mode"])
    assert got["/z/f_header_only.csv"][0] == "ok"
    assert got["/z/g_blank.csv"] == ("bad_header", [], [""])
    assert got["/z/zero.csv"][0] == "empty" and len(got["/z/zero.csv"][1]) == 8
    assert "/z/H.CSV" not in got and "/z/notes.txt" not in got


def test_conform_binds_by_name(fixture):
    zone, _ = fixture
    rows = conform.conform_columns(zone).orderBy("path", "line_no").collect()
    assert len(rows) == 9
    b = [r for r in rows if r.path == "/z/b_reordered.csv"][0]
    assert (b.customer_id, b.store_id, b.total_cost, b.price) == (1, 101, Decimal("28.50"), Decimal("1.50"))
    assert [r.sales_date for r in rows if r.path == "/z/a_exact.csv"][-1] == dt.date(2024, 1, 31)
    c = [r for r in rows if r.path == "/z/c_extra.csv"]
    assert [r.additional_columns for r in c] == ["cash, NEW10", "card", "", "X1"]
    assert c[0].product_name == "flour, fine"
    assert all(r.additional_columns is None for r in rows if r.path != "/z/c_extra.csv")


def test_empty_fact_is_typed(fixture):
    zone, _ = fixture
    df = conform.empty_fact(zone)
    assert df.count() == 0
    assert df.columns == [
        "customer_id", "store_id", "product_name", "sales_date", "sales_person_id",
        "price", "quantity", "total_cost", "additional_columns",
    ]
    assert str(df.schema["price"].dataType) == "DecimalType(18,2)"


def test_incentives_ties_rounding_and_null_names(fixture):
    zone, dims = fixture
    team = marts.sales_team_mart(enrich.star_enrich(conform.conform_columns(zone), dims))
    got = {
        (r.store_id, r.sales_person_id, r.sales_month): (r.full_name, r.total_sales, r.incentive)
        for r in metrics.sales_incentive(team).collect()
    }
    assert got == {
        (100, 1, "2024-01"): ("Ira Sen", 200.0, 2.0),
        (100, 2, "2024-01"): ("Jo Park", 200.0, 2.0),
        (100, 3, "2024-01"): (None, 20.0, 0.0),
        (100, 3, "2024-02"): (None, 60.0, 0.6),
        (101, 1, "2024-01"): ("Ira Sen", 28.5, 0.29),
    }
    ranks = {(r.store_id, r.sales_person_id, r.sales_month): r.rank
             for r in metrics.rank_in_store_month(team).collect()}
    assert ranks[(100, 3, "2024-01")] == 3


def test_customer_totals(fixture):
    zone, dims = fixture
    cust = marts.customer_mart(enrich.star_enrich(conform.conform_columns(zone), dims))
    daily = sorted(
        (r.customer_id, str(r.sales_date), float(r.total_cost), r.sum)
        for r in metrics.customer_daily_total(cust).collect()
    )
    assert daily == [
        (1, "2024-01-05", 20.0, 220.0),
        (1, "2024-01-05", 100.0, 220.0),
        (1, "2024-01-20", 28.5, 28.5),
        (2, "2024-01-31", 200.0, 200.0),
        (2, "2024-02-01", 60.0, 60.0),
    ]
    monthly = sorted(tuple(r) for r in metrics.customer_monthly_total(cust).collect())
    assert monthly == [(1, "2024-01", 248.5), (2, "2024-01", 200.0), (2, "2024-02", 60.0)]


def test_orphans_name_first_failing_dimension(fixture):
    zone, dims = fixture
    got = sorted(
        (r.path, r.line_no, r.reason)
        for r in enrich.orphan_sales(conform.conform_columns(zone), dims).collect()
    )
    assert got == [
        ("/z/c_extra.csv", 2, "customer"),
        ("/z/c_extra.csv", 3, "store"),
        ("/z/c_extra.csv", 4, "sales_person"),
    ]


def test_all_null_month_ranks_first_with_null_incentive(spark):
    team = spark.createDataFrame(
        [(7, 1, "A", "B", None, "2024-05"), (7, 2, "C", "D", None, "2024-05")],
        "store_id bigint, sales_person_id bigint, sales_person_first_name string, "
        "sales_person_last_name string, total_cost decimal(18,2), sales_month string",
    )
    got = metrics.sales_incentive(team).collect()
    assert len(got) == 2 and all(r.incentive is None and r.total_sales is None for r in got)
    neg = spark.createDataFrame(
        [(7, 1, "A", "B", Decimal("-10.00"), "2024-05")], team.schema
    )
    assert metrics.sales_incentive(neg).first().incentive == -0.1
