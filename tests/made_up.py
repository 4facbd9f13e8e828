"""Test data factories. All names, addresses, phone numbers and corrupt records are synthetic."""

import csv
import io
import random
import zipfile
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

from orderloom.model import (
    CSV_LINES,
    DELIVERIES,
    DELIVERY_TEXT,
    FACTS,
    ORDER_COLUMNS,
    ORDER_LINES,
    PAYMENTS,
    PRODUCTS,
    WORKBOOKS,
)
from tests.helpers import write_table

JAN, FEB, MAR, APR, MAY, JUN = (date(2024, month, 15) for month in range(1, 7))


def order(number="A-1", **changes):
    """Return the order columns of a valid line, with optional overrides."""
    return {
        "order_number": number,
        "client_name": "Alder Band",
        "product_name": "Cello",
        "product_type": "Bowed",
        "unit_price": 100.0,
        "product_quantity": 2,
        "total_price": 200.0,
        "currency": "GBP",
        "delivery_address": "1 Mill Lane",
        "delivery_city": "Farwick",
        "delivery_postcode": "ZZ1 1ZZ",
        "delivery_country": "Averland",
        "delivery_contact_number": None,
        "payment_type": "Card",
        "payment_billing_code": "BILL-1",
        "payment_date": date(2024, 1, 2),
        **changes,
    }


def make_fact(number="A-1", **changes):
    """Return the fact row produced by loading `order(number)` into an empty warehouse."""
    values = order(number) | dict.fromkeys(FACTS.refers_to, 1) | changes
    return {name: values[name] for name in FACTS.columns}


def make_delivery(
    delivery_id,
    client="Alder Band",
    address="1 Mill Lane",
    postcode="ZZ1 1ZZ",
    **changes,
):
    attributes = dict(
        zip(DELIVERY_TEXT, [client, address, postcode, "Farwick", "Averland", None])
    )
    validity = {"valid_from": date(2023, 1, 1), "valid_to": None, "most_recent": 1}
    return {"delivery_id": delivery_id, **attributes, **validity, **changes}


def make_product(product_id, name="Cello", kind="Bowed", price=100.0):
    return dict(zip(PRODUCTS.columns, [product_id, name, kind, price]))


def make_payment(payment_id, payment_date=date(2024, 1, 2), kind="Card", code=None):
    return dict(
        zip(
            PAYMENTS.columns,
            [payment_id, code or f"BILL-{payment_id}", kind, payment_date],
        )
    )


def make_order_lines(batches):
    """Flatten a `{load_date: orders}` mapping into order lines with sequential IDs."""
    dated_lines = [
        (load_date, line) for load_date, orders in batches.items() for line in orders
    ]
    return [
        {"line_id": n, "load_date": load_date, **line}
        for n, (load_date, line) in enumerate(dated_lines, 1)
    ]


def csv_record(line):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(line.values())
    return buffer.getvalue().removesuffix("\r\n")


def csv_lines(records, file_name="export.csv", first_id=1):
    return [
        {"record_id": n, "file_name": file_name, "load_date": JAN, "raw_text": record}
        for n, record in enumerate(records, first_id)
    ]


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_xlsx_package(rows, shared_strings="", properties=""):
    """Build a workbook whose first sheet is sheet2.xml. Styles 1 and 2 are dates; 3 is numeric."""
    relationships = [
        ("a", "worksheet", "worksheets/sheet1.xml"),
        ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
        ("c", "styles", "styles.xml"),
        ("d", "sharedStrings", "sharedStrings.xml"),
    ]
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, rel_type, path in relationships
    )
    parts = {
        "workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>'
            '<sheet name="Orders" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>'
        ),
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
        "styles.xml": (
            f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;days&quot;"/></numFmts><cellXfs>'
            '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
            "</cellXfs></styleSheet>"
        ),
        "sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def _build_cell_xml(cell_ref, value):
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    if isinstance(value, bool):
        return f'<c r="{cell_ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, datetime):
        serial = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        return f'<c r="{cell_ref}" s="2"><v>{serial}</v></c>'
    if isinstance(value, date):
        return f'<c r="{cell_ref}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    return f'<c r="{cell_ref}" s="3"><v>{value!r}</v></c>'


def make_xlsx(rows):
    """Build a workbook from rows of Python values. Supports at most 26 columns."""
    rows_xml = (
        "".join(
            _build_cell_xml(f"{chr(65 + column)}{row_number}", value)
            for column, value in enumerate(row)
        )
        for row_number, row in enumerate(rows, 1)
    )
    return make_xlsx_package(
        "".join(f'<row r="{n}">{row}</row>' for n, row in enumerate(rows_xml, 1))
    )


def make_order_workbook(*orders):
    return make_xlsx([list(ORDER_COLUMNS), *(line.values() for line in orders)])


def make_workbook_rows(contents, load_dates=None):
    return [
        {
            "workbook_id": n,
            "file_name": f"{n}.xlsx",
            "load_date": load_date,
            "content": content,
        }
        for n, (content, load_date) in enumerate(
            zip(contents, load_dates or [JAN] * len(contents)), 1
        )
    ]


class EdgeCaseGenerator:
    """Generate low-cardinality random rows with many ties, duplicate keys and case/space variants."""

    CLIENTS = [
        "",
        "ab",
        "abc",
        "acb",
        "b\tc",
        'the "x", ltd',
        "élan",
        "elan",
        "ｚ",
        "🎺",
    ]

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def respell(self, text):
        return text and self.pick(
            [text, text, text.upper(), f" {text}", f"{text.title()}  "]
        )

    def order(self, number):
        pick = self.pick
        client_index = self.random.randrange(45)
        client = (
            self.CLIENTS[client_index]
            if client_index < len(self.CLIENTS)
            else f"client {client_index}"
        )
        if self.random.random() < 0.2:
            client = "chain"
        address = pick(
            [
                *[f"{client_index % 38} road"] * 12,
                "",
                "hall\nannex",
                f"{pick(range(38))} road",
            ]
        )
        postcode = pick([*[f"p {client_index % 3}"] * 10, "p0", "", "p 1"])
        price = pick([0.0, -0.0, 0.1, 10.0, 10.0, 10.0, 12.5, 90.0])
        quantity = pick([-1, 0, 1, 3])
        return order(
            number,
            client_name=self.respell(client),
            product_name=self.respell(
                pick(["", "øboe", *(f"drum {n}" for n in range(12))])
            ),
            product_type=self.respell(pick(["brass", "keys", ""])),
            unit_price=price,
            product_quantity=quantity,
            total_price=pick([price * quantity, price * quantity, 0.3, 7.0]),
            currency=pick(["GBP", "GBP", "gbp", "EUR"]),
            delivery_address=self.respell(address),
            delivery_city=self.respell(pick([None, "", "farwick", "ostby"])),
            delivery_postcode=self.respell(postcode),
            delivery_country=self.respell(pick([None, "averland", "av"])),
            delivery_contact_number=pick([None, " ", f"+999 000 {client_index:04}"]),
            payment_type=self.respell(pick(["card", "card", "cash"])),
            payment_billing_code=self.respell(f"bill {pick(range(30))}"),
            payment_date=pick(
                [date(2023, 10, 1), date(2023, 12, 31), date(2024, 1, 1), MAY]
            ),
        )

    def with_gaps(self, line):
        return {
            name: None if self.random.random() < 0.06 else v for name, v in line.items()
        }

    def lines(self):
        """Generate six batches out of ID order, with nulls in March and duplicate orders in May."""
        order_numbers = [f"{prefix}{n}" for n in range(70) for prefix in ("N", "n")]
        batches = {
            load_date: [
                self.order(number) for number in self.random.sample(order_numbers, 35)
            ]
            for load_date in (APR, JAN, JUN, FEB)
        }
        batches[MAR] = [
            self.with_gaps(self.order(number)) for number in order_numbers[::2]
        ]
        batches[MAR].append(
            self.order("unpriced") | {"product_name": "Lute", "unit_price": None}
        )
        batches[MAY] = [
            self.order(self.pick(order_numbers[-20:])) for _ in range(30)
        ] * 2
        return make_order_lines(batches)

    def deliveries(self):
        dates = [
            None,
            date(2022, 1, 1),
            date(2022, 12, 31),
            date(2023, 1, 1),
            date(2023, 6, 1),
        ]
        return [
            {
                "delivery_id": delivery_id,
                **{
                    name: value
                    for name, value in self.order("").items()
                    if name in DELIVERY_TEXT
                },
                "valid_from": self.pick(dates),
                "valid_to": self.pick(dates),
                "most_recent": self.pick([0, 0, 1, 1, 1, 2]),
            }
            for delivery_id in self.random.sample(range(-20, 300), 70)
        ]

    def products(self):
        names = sorted({self.respell(f"drum {self.pick(range(8))}") for _ in range(14)})
        return [
            {
                "product_id": product_id,
                "product_name": name,
                "product_type": self.respell(self.pick([None, "brass", "keys"])),
                "unit_price": self.pick([10.0, 90.0, 12.5]),
            }
            for product_id, name in zip(
                self.random.sample(range(1, 20), 15), [*names, "Gong"]
            )
        ]

    def payments(self):
        codes = sorted(
            {self.respell(f"bill {self.pick(range(20))}") for _ in range(25)}
        )
        dates = [
            None,
            date(2022, 1, 1),
            date(2022, 6, 30),
            date(2023, 1, 1),
            date(2023, 6, 1),
        ]
        return [
            {
                "payment_id": payment_id,
                "payment_billing_code": code,
                "payment_type": self.respell(self.pick([None, "card", "cash"])),
                "payment_date": self.pick(dates),
            }
            for payment_id, code in zip(self.random.sample(range(1, 30), 25), codes)
        ]

    def facts(self, deliveries):
        delivery_ids = [row["delivery_id"] for row in deliveries]
        return [
            self.order(number)
            | {
                "delivery_id": self.pick(
                    [
                        delivery_ids[0],
                        self.pick([*delivery_ids, 999]),
                        self.pick(delivery_ids),
                    ]
                ),
                "product_id": self.pick(range(1, 20)),
                "payment_id": self.pick(range(3, 30)),
            }
            for number in [
                *(f"N{n}" for n in range(30)),
                *(f"S{n}" for n in range(200)),
            ]
        ]

    def csv_lines(self):
        edge_values = {
            "unit_price": [" 4.5 ", "1e3", ".5", "5.", "+1", "NaN", " ", "1,5"],
            "product_quantity": [" 007", "2147483648", "-2147483648", "2.0", "\t1"],
            "payment_date": [
                "29/02/2024",
                "2023-02-29",
                "2024-01-02 23:59:59",
                "1/2/2024",
                "2024",
            ],
        }
        records = ["", ",".join(ORDER_COLUMNS), "Total: 12 rows", "," * 15, " "]
        for _ in range(150):
            line = self.with_gaps(self.order(f"C{self.pick(range(60))}"))
            column = self.pick(list(edge_values))
            line[column] = self.pick([line[column], self.pick(edge_values[column])])
            record = csv_record(line)
            malformed = [record + ",", record[:-25], f'"{record}', f'x"y"{record}']
            records.append(self.pick([record] * 8 + malformed))
        self.random.shuffle(records)
        rows = csv_lines(records[:80], "a.csv") + csv_lines(records[80:], "b.csv", 1000)
        rows = [row | {"load_date": self.pick([JAN, FEB])} for row in rows]
        return rows + rows[::7] + csv_lines([""], "blank.csv", 5000)

    def workbooks(self):
        contents = [
            make_order_workbook(*(self.order(f"W{n + k}") for k in range(6)))
            for n in range(5)
        ]
        return make_workbook_rows(
            [*contents, make_order_workbook(), contents[0][:200]], [FEB, JAN] * 4
        )


def write_edge_case_tables(output_dir, seed=0):
    generator = EdgeCaseGenerator(seed)
    deliveries = generator.deliveries()
    for table, rows in [
        (ORDER_LINES, generator.lines()),
        (CSV_LINES, generator.csv_lines()),
        (WORKBOOKS, generator.workbooks()),
        (DELIVERIES, deliveries),
        (PRODUCTS, generator.products()),
        (PAYMENTS, generator.payments()),
        (FACTS, generator.facts(deliveries)),
    ]:
        write_table(output_dir, table, rows)
    return str(output_dir)
