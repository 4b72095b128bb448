"""Declared schemas of the raw ERP extracts and the feed files.

Every reader uses one of these instead of inferring types, so a column whose
type has changed fails loudly.  A column that is missing from the files reads
as NULL; ``tables.missing_columns`` finds those before a load.
"""

from __future__ import annotations

TABLE_SCHEMAS: dict[str, str] = {
    "locations": (
        "location_id bigint, location_name string, default_branch_id string, "
        "branch_description string, company string, city string, state string, "
        "region string, director string, manager string, time_zone string"
    ),
    "inv_mast": (
        "inv_mast_uid bigint, item_id string, item_desc string, product_group_id string, "
        "default_selling_unit string, purchase_pricing_unit string, "
        "cost_layers array<decimal(19,4)>"
    ),
    "inv_loc": (
        "location_id bigint, inv_mast_uid bigint, primary_supplier_id bigint, "
        "supplier_part_no string, qty_on_hand decimal(19,4), qty_allocated decimal(19,4)"
    ),
    "oe_line": (
        "order_no string, line_no bigint, inv_mast_uid bigint, qty_ordered decimal(19,4), "
        "unit_price decimal(19,4), cust_po_no string, disposition string, source_loc_id bigint, "
        "ship_loc_id bigint, required_date timestamp_ntz, date_created timestamp_ntz, "
        "customer_id string, ship2_name string, taker string, location_id bigint, "
        "carrier_id bigint, front_counter string, cancel_flag string, completed string, "
        "will_call string, order_date timestamp_ntz, promise_date timestamp_ntz"
    ),
    "oe_pick_ticket": (
        "pick_ticket_no bigint, order_no string, oe_line_no bigint, invoice_no string, "
        "print_date timestamp_ntz, ship_date timestamp_ntz, delete_flag string, "
        "print_quantity decimal(19,4)"
    ),
    "audit_trail": (
        "key1_cd string, key1_value string, line_no bigint, column_changed string, "
        "new_value string, date_created timestamp_ntz, created_by string"
    ),
    "invoice_line": (
        "invoice_no string, order_no string, oe_line_number bigint, invoice_date timestamp_ntz, "
        "order_date timestamp_ntz, ship_date timestamp_ntz, branch_id string, "
        "branch_description string, sales_location_id bigint, customer_id string, "
        "customer_name string, bill2_city string, bill2_state string, class_1id string, "
        "total_sales decimal(19,4), freight decimal(19,4), tax_amount decimal(19,4), "
        "amount_paid decimal(19,4), memo_amount decimal(19,4), item_id string, item_desc string, "
        "product_group_id string, unit_of_measure string, qty_requested decimal(19,4), "
        "qty_shipped decimal(19,4), unit_price decimal(19,4), extended_price decimal(19,4), "
        "cogs_amount decimal(19,4), gl_revenue_account_no string, invoice_line_type string, "
        "invoice_adjustment_type string, rebilled_flag string"
    ),
    "po_line": (
        "po_no bigint, line_no bigint, po_type string, vendor_id bigint, vendor_name string, "
        "location_id bigint, branch_id string, order_date timestamp_ntz, inv_mast_uid bigint, "
        "item_description string, supplier_part_no string, created_by string, "
        "unit_of_measure string, qty_ordered decimal(19,4), qty_received decimal(19,4), "
        "unit_price decimal(19,4), received_date timestamp_ntz, date_due timestamp_ntz"
    ),
    "inv_tran_bin_detail": (
        "location_id bigint, bin string, transaction_number bigint, inv_mast_uid bigint, "
        "quantity decimal(19,4), date_created timestamp_ntz, po_number bigint, created_by string"
    ),
    "b_order_hdr": (
        "ID string, CO_NUM string, ORD_NUM string, INV_NUM string, CUST_NUM string, "
        "CUST_DESC string, CUST_TYPE string, CUST_PO_NUM string, USER_ID string, "
        "SEL_WHSE string, SHIP_VIA_NUM string, TOT_ORD_DOL decimal(19,4), "
        "INV_AMT decimal(19,4), MERCH_AMT decimal(19,4), TOT_COST decimal(19,4), "
        "INV_DATE string, ORD_DATE string, PCK_DATE string, REQ_DATE string"
    ),
    "b_order_line": (
        "ID string, CO_NUM string, SEQ_NUM string, PROD_NUM string, UN_MEAS string, "
        "ORD_QTY string, SHP_QTY string, NET_PRICE decimal(19,4), PROFIT_EXT decimal(19,4), "
        "ACCT_COST decimal(19,4), MISC_GL string, WHSE_NUM string"
    ),
    "item_feed": (
        "file_name string, arrived_at timestamp_ntz, line_no bigint, item string, "
        "feed_unit string, mapped_unit string, branch_code string, qty_text string"
    ),
}

# Columns of one inventory feed file as delivered: everything is text; the
# file name comes from where the file lies, not from its content.
FEED_FILE_SCHEMA = (
    "arrived_at string, line_no string, item string, feed_unit string, "
    "mapped_unit string, branch_code string, qty_text string"
)
