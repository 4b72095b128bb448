"""Shared layouts, default parameters and SQL snippets for the datasets."""

from __future__ import annotations

# Default run parameters of the packaged jobs.  Every job takes these as
# arguments; the defaults pin a point inside the extracts' date range.
AS_OF = "2021-10-01 00:00:00"
AS_OF_DATE = "2021-10-01"
EXCLUDED_CUSTOMER = "Dusk Pools"
EXCLUDED_WAREHOUSES = ("23", "7")
EXCLUDED_CUSTOMERS = ("000004",)
GL_ACCOUNT = "29300000"
PURGE_CUTOFF = "2021-01-01 00:00:00"
DOMAIN = "CORP\\"
B_COMPANY = "01"
RECEIVING_SINCE = "2019-01-01 00:00:00"
PIVOT_MONTHS = ("2021_01", "2021_02", "2021_03", "2021_04", "2021_05", "2021_06")

SALES_COLUMNS = (
    "company string, customer_type string, customer_id string, customer_name string, "
    "customer_city string, customer_state string, created_by string, created_by_name string, "
    "cust_po_no string, order_no string, line_no string, prod_num string, prod_desc string, "
    "prod_group string, unit_of_measure string, qty_ordered double, qty_shipped double, "
    "unit_price decimal(19,4), extended_price decimal(19,4), profit_amount decimal(20,4), "
    "cogs_amount decimal(19,4), tax_amount decimal(19,4), paid_amount decimal(19,4), "
    "invoice_amount decimal(19,4), invoice_date timestamp_ntz, invoice_no string, "
    "gl_revenue_account_no string, sales_location_id string, sales_location_name string, "
    "branch_id string, branch_name string, trans_type string, trans_desc string, "
    "order_date timestamp_ntz, ship_date timestamp_ntz, required_date timestamp_ntz"
)

INVOICE_COLUMNS = (
    "order_no string, invoice_no string, invoice_date timestamp_ntz, branch_id string, "
    "branch string, order_date timestamp_ntz, total_sales decimal(19,4), "
    "total_cost decimal(19,4), channel string, company string"
)


def sql_b_date(c: str) -> str:
    """DuckDB text for the source-B date repair and parse of column ``c``."""
    return (f"(CASE WHEN {c} IN ('0000-00-00', '1606-00-00') THEN DATE '1900-01-01' "
            f"WHEN {c} = '1210-10-11' THEN DATE '2021-10-11' "
            f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


def sql_number(c: str, typ: str = "DOUBLE") -> str:
    """DuckDB text: a plain signed number after trimming blanks, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(trim({c}) AS {typ}) END)")


def sql_b_qty(c: str, typ: str = "DECIMAL(19,4)") -> str:
    """DuckDB text: source-B quantity, '' is 0, unparseable NULL."""
    return f"(CASE WHEN trim({c}) = '' THEN CAST(0 AS {typ}) ELSE {sql_number(c, typ)} END)"
