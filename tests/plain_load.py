"""Pure-Python, batch-by-batch reference implementation used to verify the Spark load."""

from orderloom.model import (
    AMOUNT_COLUMNS,
    DELIVERIES,
    FACTS,
    ORDER_LINES,
    PAYMENTS,
    PRODUCTS,
    REQUIRED_COLUMNS,
    STAR_TABLES,
)
from tests.helpers import assert_same_rows, read_table

BILLING_CODE_COLUMN = "payment_billing_code"


def key(text):
    return None if text is None else text.lower().strip(" ")


def delivery_key(row):
    return (
        key(row["delivery_address"]),
        key(row["delivery_postcode"]),
        key(row["client_name"]),
    )


def nulls_first_key(values):
    return [(value is not None, value) for value in values]


def group_into_batches(lines):
    """Group lines by load date, oldest first, with each batch sorted by line ID."""
    batches = {}
    for line in sorted(lines, key=lambda line: (line["load_date"], line["line_id"])):
        batches.setdefault(line["load_date"], []).append(line)
    return batches


def is_complete(line):
    return all(line[name] is not None for name in REQUIRED_COLUMNS)


def passes_quality_gate(batch):
    order_numbers = {line["order_number"] for line in batch}
    return len(order_numbers) == len(batch) and all(map(is_complete, batch))


def is_rename_or_move(old_key, new_key):
    field_matches = [a == b for a, b in zip(old_key, new_key)]
    return field_matches in ([True, True, False], [False, False, True])


class ReferenceWarehouse:
    def __init__(self, folder=None, strict=False):
        self.rows = {
            t.name: read_table(folder, t) if folder else [] for t in STAR_TABLES
        }
        self.strict = strict

    def load(self, load_date, batch):
        self._deliveries(
            load_date, [line for line in batch if None not in delivery_key(line)]
        )
        self._products(
            [x for x in batch if None not in (x["product_name"], x["unit_price"])]
        )
        self._payments(
            [line for line in batch if line[BILLING_CODE_COLUMN] is not None]
        )
        self._facts(batch)

    def assert_equals(self, source):
        for table in STAR_TABLES:
            expected = [
                [row[name] for name in table.columns] for row in self.rows[table.name]
            ]
            assert_same_rows(source.read(table).collect(), expected)

    def _add(self, table, values):
        max_id = max((row[table.id_column] for row in self.rows[table.name]), default=0)
        self.rows[table.name].append(values | {table.id_column: max_id + 1})

    def _deliveries(self, load_date, batch):
        existing_rows = self.rows[DELIVERIES.name]
        first_line_by_key = {delivery_key(line): line for line in reversed(batch)}
        for row in existing_rows:
            skip_expiry = row["most_recent"] != 1 or (
                self.strict and delivery_key(row) in first_line_by_key
            )
            if not skip_expiry and any(
                is_rename_or_move(delivery_key(row), k) for k in first_line_by_key
            ):
                row.update(most_recent=0, valid_to=load_date)
        existing_keys = {
            delivery_key(row)
            for row in existing_rows
            if row["most_recent"] == 1 or not self.strict
        }
        validity = {"valid_from": load_date, "valid_to": None, "most_recent": 1}
        for new_key in sorted(first_line_by_key.keys() - existing_keys):
            self._add(DELIVERIES, first_line_by_key[new_key] | validity)

    def _products(self, batch):
        def price_desc_key(line):
            product_type = line["product_type"]
            return (
                -line["unit_price"],
                line["product_name"],
                product_type is None,
                product_type,
            )

        for name in sorted({key(line["product_name"]) for line in batch}):
            max_price_line = min(
                (x for x in batch if key(x["product_name"]) == name), key=price_desc_key
            )
            matches = [
                row
                for row in self.rows[PRODUCTS.name]
                if key(row["product_name"]) == name
            ]
            for row in matches:
                row["unit_price"] = max_price_line["unit_price"]
            if not matches:
                self._add(PRODUCTS, max_price_line)

    def _payments(self, batch):
        def payment_key(line):
            return (
                key(line[BILLING_CODE_COLUMN]),
                key(line["payment_type"]),
                line["payment_date"],
            )

        def sort_key(line):
            return nulls_first_key(
                [*payment_key(line), line[BILLING_CODE_COLUMN], line["payment_type"]]
            )

        candidates = {}
        for line in sorted(batch, key=sort_key):
            candidates.setdefault(payment_key(line), line)
        for candidate in candidates.values():
            if all(
                row[BILLING_CODE_COLUMN] != candidate[BILLING_CODE_COLUMN]
                for row in self.rows[PAYMENTS.name]
            ):
                self._add(PAYMENTS, candidate)

    def _facts(self, batch):
        dimension_lookups = [
            (DELIVERIES, delivery_key),
            (PRODUCTS, lambda row: key(row["product_name"])),
            (PAYMENTS, lambda row: key(row[BILLING_CODE_COLUMN])),
        ]
        facts = self.rows[FACTS.name]
        for line in batch:
            fact = {name: line[name] for name in ["order_number", *AMOUNT_COLUMNS]}
            for table, join_key in dimension_lookups:
                matches = [
                    row
                    for row in self.rows[table.name]
                    if join_key(row) == join_key(line)
                ]
                fact[table.id_column] = min(
                    (r[table.id_column] for r in matches), default=None
                )
            is_new = all(row["order_number"] != fact["order_number"] for row in facts)
            if is_new and None not in fact.values():
                facts.append(fact)


def load_accepted_batches(folder):
    """Build a reference warehouse from `folder` and load the batches that pass the quality gate."""
    reference = ReferenceWarehouse(folder)
    for load_date, batch in group_into_batches(read_table(folder, ORDER_LINES)).items():
        if passes_quality_gate(batch):
            reference.load(load_date, batch)
    return reference
