"""Test report and audit jobs on small datasets against manually calculated expected results.

The inputs cover each rule's edge cases: nulls, ties, empty strings, missing rows and boundary values.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from orderloom.jobs import JOBS
from orderloom.model import (
    CSV_LINES,
    DELIVERIES,
    FACTS,
    OPTIONAL_COLUMNS,
    ORDER_LINES,
    PAYMENTS,
    PRODUCTS,
)
from orderloom.sources.csv_exports import HEADER
from tests.helpers import assert_same_rows, write_table
from tests.made_up import (
    APR,
    FEB,
    JAN,
    MAR,
    csv_lines,
    csv_record,
    make_delivery,
    make_fact,
    make_order_lines,
    order,
    make_payment,
    make_product,
)

TABLES = {
    "lines": ORDER_LINES,
    "csv": CSV_LINES,
    "deliveries": DELIVERIES,
    "products": PRODUCTS,
    "payments": PAYMENTS,
    "facts": FACTS,
}
EXAMPLES = {}


def register_example(job, gives, where="true", **tables):
    EXAMPLES[job] = gives, where, tables


def facts(columns, *rows):
    """Build fact rows F0, F1, ..., overriding the defaults for the given columns."""
    return [
        make_fact(f"F{n}", **dict(zip(columns.split(), row)))
        for n, row in enumerate(rows)
    ]


def make_orders(columns, *rows):
    return [
        order(f"A{n}") | dict(zip(columns.split(), row)) for n, row in enumerate(rows)
    ]


def make_january_lines(columns, *rows):
    return make_order_lines({JAN: make_orders(columns, *rows)})


def version(delivery_id, client_name, site, valid_from, valid_to=None, flag=None):
    """Build a delivery version. `site` is a two-character string: address, then postcode."""
    flag = int(valid_to is None) if flag is None else flag
    return make_delivery(
        delivery_id,
        client_name,
        *site,
        valid_from=valid_from,
        valid_to=valid_to,
        most_recent=flag,
    )


SITE_COLUMNS = "client_name delivery_address delivery_postcode"
NEW_YEAR = date(2024, 1, 1)
YEAR_END = date(2023, 12, 31)

register_example(
    "top_clients_by_revenue",
    deliveries=[
        *(make_delivery(n, name) for n, name in enumerate(["b", " B", "a", ""], 1)),
        *(make_delivery(n, f"small {n}") for n in range(10, 30)),
    ],
    facts=facts(
        "delivery_id total_price currency",
        *[(1, 12.004), (2, -2.0), (3, 10.0), (4, 1.0, "gbp"), (99, 500.0)],
        *((n, 1.0) for n in range(10, 30)),
    ),
    gives=[
        ("GBP", 1, "a", 10.0, 1, 1),
        ("GBP", 2, "b", 10.004, 2, 2),
        *(("GBP", n - 7, f"small {n}", 1.0, 1, 1) for n in range(10, 28)),
        ("gbp", 1, "", 1.0, 1, 1),
    ],
)
register_example(
    "top_products_by_type",
    products=[
        make_product(1, "Cello"),
        make_product(2, "CELLO", " BOWED"),
        make_product(3, "Gong", None),
    ],
    payments=[
        make_payment(1, NEW_YEAR),
        make_payment(2, YEAR_END),
        make_payment(3, None),
    ],
    facts=facts(
        "product_id payment_id product_quantity",
        *[
            (2, 1, 5),
            (2, 1, -2),
            (1, 1, 3),
            (3, 2, -1),
            (1, 3, 9),
            (9, 1, 9),
            (1, 9, 9),
        ],
    ),
    gives=[
        (2024, "bowed", 1, 1, "Cello", 3),
        (2024, "bowed", 2, 2, "CELLO", 3),
        (2023, None, 1, 3, "Gong", -1),
    ],
)
register_example(
    "client_cohort_retention",
    deliveries=[
        make_delivery(1, "a"),
        make_delivery(2, "A "),
        make_delivery(3, "b"),
        make_delivery(4, "c"),
    ],
    payments=[
        make_payment(1, YEAR_END),
        make_payment(2, NEW_YEAR),
        make_payment(3, MAR),
        make_payment(4, None),
    ],
    facts=facts(
        "delivery_id payment_id", (1, 1), (1, 1), (3, 1), (2, 2), (3, 3), (4, 3), (4, 4)
    ),
    gives=[
        (date(2023, 12, 1), 0, 2, 2, 1.0),
        (date(2023, 12, 1), 1, 1, 2, 0.5),
        (date(2023, 12, 1), 3, 1, 2, 0.5),
        (date(2024, 3, 1), 0, 1, 1, 1.0),
    ],
)
register_example(
    "adhoc_star_sql",
    deliveries=[
        make_delivery(1, "a"),
        make_delivery(2, "A", delivery_country=" AVERLAND", most_recent=0),
        make_delivery(3, "b", delivery_country=None),
    ],
    products=[make_product(1), make_product(2, "Gong", None)],
    payments=[make_payment(1), make_payment(2, None)],
    facts=facts(
        "delivery_id product_id payment_id total_price product_quantity",
        *[(1, 1, 1, 9.0, 3), (2, 1, 1, -4.0, -1), (3, 2, 2, 1.0, 1)],
        *[(9, 1, 1), (1, 9, 1), (1, 1, 9)],
    ),
    gives=[
        (2024, "averland", "bowed", "GBP", 2, 2, 5.0, 1),
        (None, None, None, "GBP", 1, 1, 1.0, 1),
    ],
)
register_example(
    "products_bought_together",
    facts=facts(
        "payment_id product_id",
        *(
            (payment_id, product_id)
            for payment_id, product_ids in enumerate(
                [[1, 2, 3, 3], [2, 1, 3], [1, 2], [1], [3], [4]]
            )
            for product_id in product_ids
        ),
    ),
    gives=[(1, 2, 3, 3 * 6 / (4 * 3))],
)
register_example(
    "payment_code_conflicts",
    payments=[make_payment(1, None, None, "x"), make_payment(2, JAN, "card", "y")],
    lines=make_january_lines(
        "payment_billing_code payment_type payment_date",
        *[
            (" X", None, None),
            (" X", None, None),
            ("y", " CARD", None),
            ("y", None, JAN),
        ],
        *[("", "", JAN), ("", "cash", FEB), (None, "a", JAN), (None, "b", FEB)],
    ),
    gives=[("x", 2, 0, 0, None, None, 2, 1), ("", 1, 2, 2, JAN, FEB, 2, 0)],
)
register_example(
    "ignored_order_corrections",
    facts=[make_fact("A")],
    lines=make_january_lines(
        "order_number currency product_quantity total_price",
        *[("A",), ("a", "EUR"), ("A", "gbp"), ("A", "gbp"), ("A", None, 3, None)],
    ),
    gives=[
        (3, "A", "currency", 200.0, 200.0),
        (4, "A", "currency", 200.0, 200.0),
        (5, "A", "currency,product_quantity,total_price", 200.0, None),
    ],
)
register_example(
    "delivery_detail_drift",
    deliveries=[make_delivery(1, " ALDER BAND"), make_delivery(2, most_recent=0)],
    lines=make_order_lines(
        {
            FEB: make_orders(" ".join(OPTIONAL_COLUMNS), (None, "AVERLAND ", "")),
            JAN: make_orders(
                "delivery_city delivery_country", ("Early", "Av"), ("Ostby", "Av")
            ),
        }
    ),
    gives=[
        (1, "delivery_city", "Farwick", "Ostby", JAN),
        (1, "delivery_contact_number", None, "", FEB),
    ],
)
register_example(
    "product_price_history",
    products=[make_product(2, "cello", price=1.0), make_product(1, "CELLO", price=7.0)],
    lines=make_order_lines(
        {
            JAN: make_orders(
                "product_name unit_price", ("Cello", 5.0), ("cello ", 6.0), ("", 0.0)
            ),
            FEB: make_orders(
                "product_name unit_price", ("Cello", None), (None, 9.0), ("", 0.0)
            ),
            MAR: make_orders("product_name unit_price", ("Cello", 6.5)),
        }
    ),
    gives=[
        ("cello", JAN, 6.0, 7.0, "lowered"),
        ("cello", MAR, 6.5, 6.0, "raised"),
        ("", JAN, 0.0, None, "new"),
        ("", FEB, 0.0, 0.0, "same"),
    ],
)
register_example(
    "star_key_lookup",
    deliveries=[make_delivery(5), make_delivery(4, "ALDER BAND", most_recent=0)],
    products=[make_product(3), make_product(8, "cello"), make_product(9, " Cello")],
    payments=[make_payment(1, None, "Cash")],
    facts=[make_fact("A")],
    lines=make_january_lines(
        "order_number product_name", ("A",), ("a", "Cello\t"), (None, None)
    ),
    gives=[(1, 4, 3, 1, 6, True), (2, 4, None, 1, 0, False), (3, 4, None, 1, 0, False)],
)
register_example(
    "delivery_expiry_reasons",
    deliveries=[
        version(1, "a", "xp", JAN),
        version(2, "b", "yp", JAN),
        version(3, "c", "xp", JAN, FEB),
        version(4, "d", "yq", JAN),
    ],
    lines=make_january_lines(
        SITE_COLUMNS, *["Axp", "ayq", "AYQ", "azr", "axq", "bxp"], ("e", "x", None)
    ),
    gives=[(1, 1, 2, True), (4, 1, 0, False)],
)
register_example(
    "load_reconciliation",
    facts=[make_fact("S")],
    lines=make_order_lines(
        {
            JAN: [
                order("A"),
                order("B", currency=None, product_quantity=None, total_price=None),
            ],
            FEB: [order("A"), order("S"), order("s", total_price=1.0)],
            MAR: [order("A", currency="EUR")],
            APR: [order("C"), order("C")],
        }
    ),
    gives=[
        (JAN, "GBP", "rejected", 1, 2, 200.0),
        (JAN, None, "rejected", 1, None, None),
        (FEB, "GBP", "loaded", 2, 4, 201.0),
        (FEB, "GBP", "ignored", 1, 2, 200.0),
        (MAR, "EUR", "ignored", 1, 2, 200.0),
        (APR, "GBP", "rejected", 2, 4, 400.0),
    ],
)
register_example(
    "column_profile",
    lines=make_january_lines(
        "currency unit_price",
        *[("", 0.0), ("  ", -0.0), ("\t", 1.0), ("🎺🎺🎺", None), (None, None)],
    ),
    where="column_name IN ('currency', 'unit_price', 'delivery_contact_number')",
    gives=[
        (JAN, "currency", 5, 1, 2, 4, True, 3),
        (JAN, "unit_price", 5, 2, 0, 2, False, None),
        (JAN, "delivery_contact_number", 5, 5, 0, 0, True, None),
    ],
)
RECORDS = make_orders(
    "unit_price product_quantity total_price payment_date",
    (" -1.5 ", "2147483648", " ", "29/02/2024"),
    ("1.", " 1.0", None, " 2023-02-29"),
)
register_example(
    "csv_conversion_failures",
    csv=[
        *csv_lines([HEADER, "a,b", *map(csv_record, RECORDS)]) * 2,
        *csv_lines([""], "none", 9),
    ],
    gives=[
        ("export.csv", "unit_price", 0, 1, 1, "1."),
        ("export.csv", "product_quantity", 0, 0, 2, "2147483648"),
        ("export.csv", "total_price", 2, 0, 0, None),
        ("export.csv", "payment_date", 0, 1, 1, "2023-02-29"),
    ],
)
register_example(
    "key_spelling_variants",
    lines=make_january_lines(
        "client_name", *zip(["é", "É", "e", "é\t", "", " ", " ", None, None])
    ),
    gives=[("client_name", "é", 2, 2, "É"), ("client_name", "", 2, 3, " ")],
)
register_example(
    "batch_arrival_trend",
    lines=make_order_lines(
        {
            JAN: [
                order(payment_date=JAN - timedelta(lag_days))
                for lag_days in (-1, 0, 60, 61)
            ],
            MAR: [order(payment_date=None)],
        }
    ),
    gives=[(JAN, 4, None, 0, 1, 1, 0, 61), (MAR, 1, -3, 1, 0, 0, None, None)],
)
LINKED_DELIVERIES = [
    version(7, "a", "xp", FEB),
    version(3, " A", "yq", None),
    version(9, "", "YQ", FEB, MAR),
    version(5, "b", "xq", None),
]
register_example(
    "client_identity_groups",
    deliveries=LINKED_DELIVERIES,
    gives=[(7, 3, 3, 2), (3, 3, 3, 2), (9, 3, 3, 2), (5, 5, 1, 1)],
)
register_example(
    "revenue_by_client_identity",
    deliveries=LINKED_DELIVERIES,
    facts=facts(
        "delivery_id total_price currency",
        (7, 5.0),
        (3, -1.0),
        (5, 2.0, "EUR"),
        (1, 9.0),
    ),
    gives=[(3, "GBP", "", 2, 4.0), (5, "EUR", "b", 1, 2.0)],
)
register_example(
    "delivery_succession_chains",
    deliveries=[
        version(1, "early", "xp", FEB),
        version(2, "a", "xp", JAN, FEB),
        version(3, "a", "yp", FEB),
        version(4, "b", "XP", FEB, MAR),
        version(5, "c", "xp", FEB, MAR, flag=1),
        version(6, "B", "zr", MAR, None, flag=0),
        version(7, "c", "zr", MAR),
        version(8, "d", "zr", None),
    ],
    gives=[(2, 4, 6, 2), (4, 6, 6, 1), *((n, None, n, 0) for n in (1, 3, 5, 6, 7, 8))],
)
register_example(
    "delivery_as_of_lookup",
    deliveries=[
        version(1, "a", "xp", JAN, MAR),
        version(2, "A", "yq", FEB, APR),
        version(3, "a", "zr", FEB, APR),
        version(4, "a", "zs", None),
        version(5, "a", "zt", JAN, flag=0),
    ],
    payments=[
        make_payment(n, payment_date)
        for n, payment_date in enumerate([NEW_YEAR, None, FEB, MAR, APR])
    ],
    facts=facts(
        "delivery_id payment_id", (1, 2), (1, 3), (4, 4), (4, 0), (1, 1), (9, 2), (1, 9)
    ),
    gives=[
        ("F0", 1, FEB, 1),
        ("F1", 1, MAR, 3),
        ("F2", 4, APR, 5),
        ("F3", 4, NEW_YEAR, None),
        ("F4", 1, None, None),
        ("F5", 9, FEB, None),
        ("F6", 1, None, None),
    ],
)
register_example(
    "revenue_by_place_rollup",
    deliveries=[
        make_delivery(1),
        make_delivery(2, delivery_city=" FARWICK"),
        make_delivery(3, delivery_city=None, delivery_country=None),
    ],
    facts=facts(
        "delivery_id total_price", (1, 5.0), (1, -1.0), (2, 2.0), (3, 1.0), (9, 9.0)
    ),
    gives=[
        ("GBP", "city", "averland", "farwick", 3, 2, 6.0),
        ("GBP", "city", None, None, 1, 1, 1.0),
        ("GBP", "country", "averland", None, 3, 2, 6.0),
        ("GBP", "country", None, None, 1, 1, 1.0),
        ("GBP", "total", None, None, 4, 3, 7.0),
    ],
)
register_example(
    "monthly_revenue_trend",
    products=[make_product(1, kind=None)],
    payments=[
        make_payment(*row)
        for row in enumerate([date(2023, 3, 31), YEAR_END, JAN, MAR, None])
    ],
    facts=facts(
        "payment_id total_price",
        (0, 1.0),
        (1, 2.0),
        (2, 4.0),
        (3, 9.0),
        (3, -1.0),
        (4,),
    ),
    gives=[
        (None, "GBP", date(2023, 3, 1), 1, 1.0, 1.0, None),
        (None, "GBP", date(2023, 12, 1), 1, 2.0, 3.0, None),
        (None, "GBP", NEW_YEAR, 1, 4.0, 4.0, None),
        (None, "GBP", date(2024, 3, 1), 2, 8.0, 12.0, 1.0),
    ],
)
register_example(
    "payment_type_mix",
    payments=[
        make_payment(1),
        make_payment(2, kind=" CARD"),
        make_payment(3, kind=None),
        make_payment(4, None),
    ],
    facts=facts("payment_id currency", (1,), (1,), (1, "EUR"), (2,), (3,), (4,), (9,)),
    gives=[
        (NEW_YEAR, "GBP", "card", 2, 600.0, 2 / 3),
        (NEW_YEAR, "GBP", None, 1, 200.0, 1 / 3),
        (NEW_YEAR, "EUR", "card", 1, 200.0, 1.0),
        (None, "GBP", "card", 1, 200.0, 1.0),
    ],
)
register_example(
    "list_price_variance",
    products=[make_product(1, price=10.0), make_product(2, "Unsold")],
    facts=facts(
        "product_quantity total_price product_id",
        *[
            (1, 9.99),
            (1, 9.996),
            (1, 10.004),
            (2, 20.01),
            (0, 5.0),
            (-1, -20.0),
            (1, 1.0, 9),
        ],
    ),
    gives=[(1, "GBP", 10.0, 4, 35.0, 40.0, 1, 1)],
)
register_example(
    "billing_totals",
    payments=[make_payment(1, JAN, code="x"), make_payment(2, None, code="X ")],
    facts=facts(
        "product_id total_price currency payment_id",
        *[(1, 5.0), (1, -1.0), (2, 2.0), (1, 7.0, "EUR"), (1, 9.0, "GBP", 9)],
    ),
    gives=[
        (1, "GBP", "x", JAN, 3, 2, 6.0),
        (1, "EUR", "x", JAN, 1, 1, 7.0),
        (2, None, "X ", None, 0, 0, None),
    ],
)
register_example(
    "duplicate_order_numbers",
    lines=make_order_lines(
        {
            FEB: [order("A"), order("A", currency="gbp"), order(None), order(None)],
            JAN: [
                order("A"),
                order("a"),
                order("", currency=None),
                order("", currency=None),
            ],
        }
    ),
    gives=[("A", 3, 2, 2, 2, 5), ("", 2, 1, 2, 1, 7)],
)
register_example(
    "unit_price_outliers",
    lines=make_january_lines(
        "unit_price product_name",
        *[
            (1.9,),
            (2.0,),
            (8.0, " CELLO"),
            (9.0,),
            (32.0,),
            (32.1,),
            (0.0,),
            (-5.0,),
            (None,),
        ],
        *[(1.0, "Gong"), (1.0, "Gong"), (1.0, "Gong"), (99.0, "Gong")],
    ),
    gives=[(1, "cello", 1.9, 8.0, "low"), (6, "cello", 32.1, 8.0, "high")],
)
register_example(
    "warehouse_integrity_audit",
    deliveries=[
        version(1, "a", "xp", JAN, JAN),
        version(2, "A ", "XP", FEB, JAN, flag=1),
        version(3, "b", "xp", None, flag=0),
        version(4, "c", "xp", JAN, flag=2),
    ],
    products=[make_product(2, ""), make_product(1, " "), make_product(3, "\t")],
    payments=[make_payment(1, code="x"), make_payment(2, None, code="X")],
    gives=[
        (DELIVERIES.name, 2, "shared_key"),
        (DELIVERIES.name, 2, "current_but_closed"),
        (DELIVERIES.name, 2, "ends_before_start"),
        (DELIVERIES.name, 3, "expired_but_open"),
        (DELIVERIES.name, 3, "no_start"),
        (DELIVERIES.name, 4, "bad_flag"),
        (PRODUCTS.name, 2, "shared_key"),
        (PAYMENTS.name, 2, "shared_key"),
    ],
)
register_example(
    "client_current_version_audit",
    deliveries=[
        *(version(n, "a", "xp", JAN) for n in (1, 2)),
        version(3, " A", "xp", None, FEB),
        version(4, "b", "xp", JAN, flag=2),
        version(5, "c", "xp", JAN, FEB, flag=1),
    ],
    gives=[("a", 3, 2, "several", 2), ("b", 1, 0, "none", 4)],
)
register_example(
    "similar_client_names",
    deliveries=[make_delivery(1, "ABCD", postcode="P 1")],
    lines=make_january_lines(
        "client_name delivery_postcode",
        *[
            ("abcd ", "p1"),
            ("bacd", "p1"),
            ("abc🎺", " p1"),
            ("abce", "p2"),
            ("a", " "),
            ("b", " "),
        ],
    ),
    gives=[("p1", "abcd", "bacd", 2), ("p1", "abcd", "abc🎺", 1)],
)
register_example(
    "column_dependencies",
    lines=make_january_lines(
        "currency unit_price",
        *[
            ("a", 0.0),
            (" A", -0.0),
            ("a", 1.0),
            ("a", 2.0),
            ("", 1.0),
            (None, 3.0),
            ("b", None),
        ],
    ),
    where="determinant IN ('currency', 'unit_price') AND dependent RLIKE 'currency|unit|contact'",
    gives=[
        ("currency", "unit_price", 5, 2, 1, 2, False),
        ("unit_price", "currency", 5, 3, 1, 1, False),
        ("currency", "delivery_contact_number", 0, 0, 0, 0, True),
        ("unit_price", "delivery_contact_number", 0, 0, 0, 0, True),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future holding the output rows of each selected example, keyed by job name.

    Jobs run concurrently because query planning dominates their runtime on small inputs.
    """

    def run_job(job, data_dir):
        _, where, tables = EXAMPLES[job]
        for name, rows in tables.items():
            write_table(data_dir, TABLES[name], rows)
        return JOBS[job](spark, str(data_dir)).where(where).collect()

    selected_cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        jobs = [case.params["job"] for case in selected_cases]
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp(job)) for job in jobs
        }


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    expected, _, _ = EXAMPLES[job]
    assert_same_rows(results[job].result(), expected)
