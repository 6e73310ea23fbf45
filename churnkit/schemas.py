"""Declared schemas of the six subscription tables.

Column names are lower case (unquoted identifiers fold to lower case in
the SQL the tables were first defined with).  Every column is nullable
and no table declares a key.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Spark DDL of each stored table, in file column order.
CUSTOMERS_DDL = (
    "customerid STRING, gender STRING, dob DATE, district INT, zip INT, streetid INT"
)
CUSTOMERS_TEXT_ZIP_DDL = (
    "customerid STRING, gender STRING, dob DATE, district INT, zip STRING, streetid INT"
)
FORMULA_DDL = "formulaid STRING, formulacode SMALLINT, formulatype STRING, duration SMALLINT"
SUBSCRIPTIONS_DDL = (
    "subscriptionid STRING, customerid STRING, productid STRING, pattern STRING, "
    "startdate DATE, enddate DATE, nbrnewspapers SMALLINT, nbrstart SMALLINT, "
    "renewaldate DATE, paymenttype STRING, paymentstatus STRING, paymentdate DATE, "
    "formulaid STRING, grossformulaprice DOUBLE, netformulaprice DOUBLE, "
    "netnewspaperprice DOUBLE, productdiscount DOUBLE, formuladiscount DOUBLE, "
    "totaldiscount DOUBLE, totalprice DOUBLE, totalcredit DOUBLE"
)
DELIVERY_DDL = (
    "deliveryid STRING, subscriptionid STRING, deliverytype STRING, deliveryclass STRING, "
    "deliverycontext STRING, startdate DATE, enddate DATE"
)
COMPLAINTS_DDL = (
    "complaintid STRING, customerid STRING, productid STRING, complaintdate DATE, "
    "complainttype SMALLINT, solutiontype SMALLINT, feedbacktype SMALLINT"
)
CREDIT_DDL = (
    "creditid STRING, subscriptionid STRING, actiontype STRING, processingdate DATE, "
    "creditscore STRING, amount DOUBLE, nbrnewspapers SMALLINT"
)
FEED_LINES_DDL = (
    "batch_id BIGINT, received_at TIMESTAMP, source_file STRING, line_no BIGINT, line STRING"
)


_TYPES = {
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "INT": T.IntegerType(),
    "SMALLINT": T.ShortType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def _struct(ddl: str) -> T.StructType:
    """Build a nullable StructType from ``name TYPE, ...`` without a running session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(CUSTOMERS_DDL),
    "formula": _struct(FORMULA_DDL),
    "subscriptions": _struct(SUBSCRIPTIONS_DDL),
    "delivery": _struct(DELIVERY_DDL),
    "complaints": _struct(COMPLAINTS_DDL),
    "credit": _struct(CREDIT_DDL),
}
TABLE_NAMES = tuple(TABLE_SCHEMAS)

CUSTOMERS_TEXT_ZIP_SCHEMA = _struct(CUSTOMERS_TEXT_ZIP_DDL)
FEED_LINES_SCHEMA = _struct(FEED_LINES_DDL)

# Declared fixed widths of the code columns (char(n) in the table definitions).
CODE_WIDTHS: dict[str, dict[str, int]] = {
    "customers": {"gender": 1},
    "formula": {"formulatype": 3},
    "subscriptions": {"paymenttype": 2},
    "delivery": {"deliverytype": 2, "deliveryclass": 3, "deliverycontext": 3},
    "complaints": {},
    "credit": {"actiontype": 2, "creditscore": 3},
}

# Raw feed file name of each typed table.
SOURCE_FILES: dict[str, str] = {
    "customers": "customers.txt",
    "formula": "formula.txt",
    "subscriptions": "subscriptions.txt",
    "delivery": "delivery.txt",
    "complaints": "complaints.txt",
    "credit": "credit.txt",
}

# Features of the modelling table, in model order.
FEATURES = (
    "numproducts",
    "customerlifetime",
    "numsubscriptions",
    "totalpaid",
    "totalcredit",
    "numcredits",
    "numcomplaints",
    "badproduct",
)
