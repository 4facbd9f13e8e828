"""Table definitions: three source tables, and four star schema tables with their constraints."""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns with their SQL types, and constraints.

    Parquet does not enforce constraints, so they are declared here as metadata: loads skip rows
    that would violate them, the warehouse records them, and audits check for remaining violations.
    """

    name: str
    columns: dict[str, str]
    required: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    refers_to: dict[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))


def pascal_case(column: str) -> str:
    """Convert a column name to the PascalCase alias that sheets and SQL may use: 'OrderNumber'."""
    return column.title().replace("_", "")


# The sixteen columns of an order line, in the order used by sheets and exports.
ORDER_COLUMNS = {
    "order_number": "string",
    "client_name": "string",
    "product_name": "string",
    "product_type": "string",
    "unit_price": "double",
    "product_quantity": "int",
    "total_price": "double",
    "currency": "string",
    "delivery_address": "string",
    "delivery_city": "string",
    "delivery_postcode": "string",
    "delivery_country": "string",
    "delivery_contact_number": "string",
    "payment_type": "string",
    "payment_billing_code": "string",
    "payment_date": "date",
}
OPTIONAL_COLUMNS = ["delivery_city", "delivery_country", "delivery_contact_number"]
REQUIRED_COLUMNS = [name for name in ORDER_COLUMNS if name not in OPTIONAL_COLUMNS]
AMOUNT_COLUMNS = ["total_price", "currency", "product_quantity"]
DELIVERY_TEXT = [
    "client_name",
    "delivery_address",
    "delivery_postcode",
    *OPTIONAL_COLUMNS,
]

# Tolerance for comparing amounts: smaller differences are rounding errors.
HALF_A_CENT = 0.005

ORDER_LINES = Table(
    "order_lines", {"line_id": "bigint", "load_date": "date", **ORDER_COLUMNS}
)
CSV_LINES = Table(
    "order_csv_lines",
    {
        "record_id": "bigint",
        "file_name": "string",
        "load_date": "date",
        "raw_text": "string",
    },
)
WORKBOOKS = Table(
    "order_workbooks",
    {
        "workbook_id": "bigint",
        "file_name": "string",
        "load_date": "date",
        "content": "binary",
    },
)

DELIVERIES = Table(
    "dim_delivery_details",
    {
        "delivery_id": "bigint",
        **dict.fromkeys(DELIVERY_TEXT, "string"),
        "valid_from": "date",
        "valid_to": "date",
        "most_recent": "int",
    },
    required=[
        "delivery_id",
        "client_name",
        "delivery_address",
        "delivery_postcode",
        "most_recent",
    ],
    unique=["delivery_id"],
)
PRODUCTS = Table(
    "dim_product_details",
    {
        "product_id": "bigint",
        "product_name": "string",
        "product_type": "string",
        "unit_price": "double",
    },
    required=["product_id", "product_name", "unit_price"],
    unique=["product_id", "product_name"],
)
PAYMENTS = Table(
    "dim_payment_details",
    {
        "payment_id": "bigint",
        "payment_billing_code": "string",
        "payment_type": "string",
        "payment_date": "date",
    },
    required=["payment_id", "payment_billing_code"],
    unique=["payment_id", "payment_billing_code"],
)
DIMENSIONS = [DELIVERIES, PRODUCTS, PAYMENTS]

_FACT_COLUMNS = {
    "order_number": "string",
    **{dimension.id_column: "bigint" for dimension in DIMENSIONS},
    **{name: ORDER_COLUMNS[name] for name in AMOUNT_COLUMNS},
}
FACTS = Table(
    "fact_orders",
    _FACT_COLUMNS,
    required=list(_FACT_COLUMNS),
    unique=["order_number"],
    refers_to={dimension.id_column: dimension.name for dimension in DIMENSIONS},
)
STAR_TABLES = [*DIMENSIONS, FACTS]
# Maps each star schema table name to its archive table.
ARCHIVE = {
    table.name: replace(
        table,
        name=f"archived_{table.name}",
        refers_to={
            column: f"archived_{name}" for column, name in table.refers_to.items()
        },
    )
    for table in STAR_TABLES
}
