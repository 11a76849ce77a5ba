"""CSV exports for ten synthetic orders, each exercising one business rule."""

from __future__ import annotations

from pathlib import Path

FILES = {
    "shop_customers_export.csv": """\
customer_id,customer_unique_id,customer_state
c01,u1,
c02,u1,SP
c03,u1,RJ
c04,u2,SP
c05,u3,SP
c06,u4,RJ
c07,u5,AM
c08,u6,
c09,u7,SP
c10,u8,MG
""",
    "shop_orders_export.csv": """\
order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date,\
order_estimated_delivery_date
o01,c01,delivered,2018-01-05 10:00:00,2018-01-10 09:00:00,2018-01-20 00:00:00
o02,c02,delivered,2018-01-31 23:00:00,2018-02-02 01:00:00,2018-02-02 00:00:00
o03,c03,shipped,2018-01-02 08:00:00,,2018-01-25 00:00:00
o04,c04,delivered,2018-02-15 12:00:00,2018-02-15 11:00:00,2018-02-15 11:00:00
o05,c05,delivered,not-a-date,2018-03-05 00:00:00,
o06,c06,canceled,2018-04-01 00:00:00,2018-04-11 00:00:00,2018-04-20 00:00:00
o07,c07,,2018-04-02 00:00:00,,2018-04-30 00:00:00
o08,c08,unavailable,2018-04-03 00:00:00,,
o09,c09,delivered,2018-04-04 00:00:00,,2018-04-25 00:00:00
o10,c99,delivered,2018-04-05 00:00:00,2018-04-08 00:00:00,2018-04-25 00:00:00
""",
    "shop_order_items_export.csv": """\
order_id,order_item_id,shipping_limit_date,price,freight_value
o01,1,2018-01-08 00:00:00,60.00,10.00
o01,2,2018-01-08 00:00:00,70.00,10.00
o02,1,2018-02-01 00:00:00,75.00,5.00
o02,1,2018-02-01 00:00:00,1.00,1.00
o03,1,not-a-date,,
o04,1,2018-02-18 00:00:00,240.00,10.00
""",
    "shop_order_payments_export.csv": """\
order_id,payment_sequential,payment_value
o01,1,100.00
o01,2,50.00
o02,1,80.00
o03,1,20.00
o04,1,250.00
o05,1,40.00
o06,1,15.00
o08,1,
o09,1,30.00
o09,1,30.00
o10,1,70.00
o99,1,500.00
""",
}

ROW_COUNTS = {
    "raw_orders": 13,
    "sales_summary": 7,
    "delivery_performance": 3,
    "quarantined_lines": 0,
}


def write_files(folder: Path, contents: dict[str, str]) -> str:
    """Write text files into a folder and return its path."""
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)
