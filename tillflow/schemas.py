"""Declared warehouse tables.

Column names, order and types of the eight point-of-sale tables, written as
Spark DDL. ``VARCHAR(n)`` records a length limit that the quality checks
enforce; such columns are stored as plain strings. ``NOT NULL`` marks key
columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column lists of the warehouse tables, in declared order.
DDL = {
    "close_order": """
        id VARCHAR(50) NOT NULL, order_no VARCHAR(50) NOT NULL, reseller_order_id VARCHAR(50),
        provider_order_id VARCHAR(50), order_date TIMESTAMP_NTZ, payment_due_date TIMESTAMP_NTZ,
        forder_date TIMESTAMP_NTZ, fpayment_due_date TIMESTAMP_NTZ, customer_name STRING,
        customer_email STRING, shipping_to STRING, currency_id VARCHAR(50), order_amount DECIMAL(20,2),
        forder_amount DECIMAL(20,2), total_amount DECIMAL(20,2), ftotal_amount DECIMAL(20,2),
        is_paid VARCHAR(50), payment_mode_id2 VARCHAR(50), payment_type_id VARCHAR(50),
        payment_type_name VARCHAR(50), payment_ref STRING, payment_from_bank STRING, status VARCHAR(50),
        modified_time TIMESTAMP_NTZ, status_desc STRING, reseller_order_no VARCHAR(50),
        reseller_total_amount DECIMAL(20,2), freseller_total_amount DECIMAL(20,2),
        provider_order_no VARCHAR(50), provider_total_amount DECIMAL(20,2),
        fprovider_total_amount DECIMAL(20,2), customer_text STRING, shipping_text STRING,
        timestamp TIMESTAMP_NTZ, outlet_name VARCHAR(100)
    """,
    "close_order_detail": """
        id BIGINT NOT NULL, order_no VARCHAR(100), store_id INT, serve_by_id INT,
        serve_by_name VARCHAR(200), sales_by_id INT, station VARCHAR(200), order_source VARCHAR(100),
        order_date DATE, order_time STRING, customer_id INT, table_no VARCHAR(200), total_guest INT,
        shipping_to VARCHAR(255), shipping_address VARCHAR(255), shipping_city_id INT,
        shipping_subdistrict_id INT, shipping_country_id INT, shipping_postal_code VARCHAR(200),
        shipping_phone VARCHAR(200), drop_ship_store_name VARCHAR(255), drop_ship_sender_name VARCHAR(255),
        drop_ship_contact_phone VARCHAR(200), notes STRING, currency_id VARCHAR(100),
        exchange_rate DECIMAL(18,4), order_amount DECIMAL(18,2), non_tax_amount DECIMAL(18,2),
        discount_sales_id INT, discount_voucher_id INT, discount_voucher_code VARCHAR(250),
        discount_amount DECIMAL(18,2), tax_amount DECIMAL(18,2), service_charge_amount DECIMAL(18,2),
        shipping_cost DECIMAL(18,2), redeemed_amount DECIMAL(18,2), rounded_amount DECIMAL(18,2),
        credit_payment_amount DECIMAL(18,2), total_amount DECIMAL(18,2), total_weight DECIMAL(18,2),
        is_paid VARCHAR(50), cash_payment VARCHAR(50), payment_date TIMESTAMP_NTZ, payment_due_date DATE,
        payment_terms INT, payment_mode_id INT, payment_currency_id VARCHAR(10),
        payment_exchange_rate DECIMAL(18,4), payment_amount DECIMAL(18,2), payment_ref VARCHAR(100),
        payment_from_bank VARCHAR(200), payment_payee VARCHAR(200), payment_received_by VARCHAR(200),
        payment_mode_id2 INT, payment_ref2 VARCHAR(100), payment_amount2 DECIMAL(18,2),
        payment_charge DECIMAL(18,2), shipping_courier_id INT, shipping_service_type VARCHAR(100),
        shipping_track_no VARCHAR(200), shipping_date DATE, received_date DATE, is_hold_stock VARCHAR(50),
        stock_deducted VARCHAR(50), total_cost_amount DECIMAL(18,2), beginning_points INT,
        earned_points INT, redeemed_points INT, balance_points INT, auto_cancel_date DATE,
        reseller_order_id BIGINT, provider_order_id BIGINT, is_posted_to_provider VARCHAR(50),
        cancel_by_reseller VARCHAR(50), unique_payment_code VARCHAR(100), jurnal_posted VARCHAR(50),
        status VARCHAR(50), stock_in_processing VARCHAR(50), stock_last_processed TIMESTAMP_NTZ,
        created_from VARCHAR(100), created_by VARCHAR(200), created_time TIMESTAMP_NTZ,
        modified_from VARCHAR(100), modified_by VARCHAR(200), modified_time TIMESTAMP_NTZ,
        sales_by_name VARCHAR(200), currency_name VARCHAR(100), customer_name VARCHAR(200),
        customer_email VARCHAR(200), customer_phone VARCHAR(100), shipping_city_name VARCHAR(200),
        shipping_city_district VARCHAR(200), shipping_subdistrict_name VARCHAR(200), shipping_state_id INT,
        shipping_state_name VARCHAR(200), shipping_country_name VARCHAR(200), payment_type_id VARCHAR(100),
        payment_type_name VARCHAR(200), payment_mode_name VARCHAR(200), bt_bank_name VARCHAR(200),
        bt_account_name VARCHAR(200), bt_account_no VARCHAR(100), payment_instructions STRING,
        payment_type_id2 VARCHAR(100), payment_type_name2 VARCHAR(200), payment_mode_name2 VARCHAR(200),
        bt_bank_name2 VARCHAR(200), bt_account_name2 VARCHAR(200), bt_account_no2 VARCHAR(100),
        payment_instructions2 STRING, shipping_courier_name VARCHAR(200), shipping_track_url VARCHAR(255),
        status_desc VARCHAR(255), reseller_order_no1 VARCHAR(10), is_order_from_reseller VARCHAR(50),
        forder_date DATE, fpayment_date DATE, fpayment_due_date DATE, fshipping_date DATE,
        freceived_date DATE, has_discount VARCHAR(50), has_tax VARCHAR(50), has_service_charge VARCHAR(50),
        has_shipping_cost VARCHAR(50), has_redeemed_amount VARCHAR(50), has_rounded_amount VARCHAR(50),
        forder_amount DECIMAL(18,2), fdiscount_amount DECIMAL(18,2), fredeemed_amount DECIMAL(18,2),
        fshipping_cost DECIMAL(18,2), ftax_amount DECIMAL(18,2), fservice_charge_amount DECIMAL(18,2),
        frounded_amount DECIMAL(18,2), ftotal_amount DECIMAL(18,2), fpayment_amount DECIMAL(18,2),
        fpayment_amount2 DECIMAL(18,2), fcredit_payment_amount DECIMAL(18,2), fpayment_charge DECIMAL(18,2),
        attachment STRING, ftotal_weight DECIMAL(18,2), serve_bys STRING, orderitems STRING,
        fdiscount_percent DECIMAL(5,2), total_item_qty INT, ftotal_item_qty INT,
        credit_outstanding_amount DECIMAL(18,2), fcredit_outstanding_amount DECIMAL(18,2),
        creditpayments STRING, is_supervisor VARCHAR(50), translogs STRING, self_pickup VARCHAR(50),
        is_credit VARCHAR(50), timestamp TIMESTAMP_NTZ
    """,
    "close_order_detail_orderitem": """
        id VARCHAR(255) NOT NULL, addon_price DECIMAL(18,2), amount DECIMAL(18,2),
        cost_amount DECIMAL(18,2), cost_price DECIMAL(18,2), created_by VARCHAR(255),
        created_from VARCHAR(255), created_time TIMESTAMP_NTZ, deal_id VARCHAR(255),
        deal_photo VARCHAR(1000), deal_photo_md VARCHAR(1000), deal_photo_xs VARCHAR(1000),
        deal_title VARCHAR(1000), discount DECIMAL(18,2), famount DECIMAL(18,2), fdiscount VARCHAR(1000),
        fprice DECIMAL(18,2), ftotal_weight DECIMAL(18,2), fweight DECIMAL(18,2),
        loyalty_points DECIMAL(18,2), modified_by VARCHAR(255), modified_from VARCHAR(255),
        modified_time TIMESTAMP_NTZ, note STRING, order_with_serial BOOLEAN, photo_md VARCHAR(1000),
        photo_variant_md VARCHAR(1000), photo_variant_xs VARCHAR(1000), photo_xs VARCHAR(1000),
        price DECIMAL(18,2), product_combo_id VARCHAR(255), product_combo_name VARCHAR(1000),
        product_combo_photo VARCHAR(1000), product_combo_photo_md VARCHAR(1000),
        product_combo_photo_xs VARCHAR(1000), product_id VARCHAR(1000), product_name VARCHAR(1000),
        product_photo VARCHAR(1000), product_sku VARCHAR(255), product_variant_id VARCHAR(255),
        product_variant_name VARCHAR(1000), product_variant_photo VARCHAR(1000),
        product_variant_sku VARCHAR(255), products STRING, qty INT, sales_order_id VARCHAR(1000),
        serial_no VARCHAR(255), status VARCHAR(1), total_loyalty_points DECIMAL(18,2),
        total_weight VARCHAR(255), weight VARCHAR(255)
    """,
    "products": """
        id INT, photo_md VARCHAR(255), photo_xs VARCHAR(255), name VARCHAR(255), sku VARCHAR(50),
        klasifikasi_id INT, klasifikasi VARCHAR(100), category_id INT, category_name VARCHAR(100),
        brand_id INT, brand_name VARCHAR(100), published VARCHAR(100), pos_hidden VARCHAR(100),
        description STRING, notes STRING, published_date DATE, collections STRING, stock_qty DECIMAL(18,2),
        hold_qty DECIMAL(18,2), is_out_stock VARCHAR(100), low_stock_alert DECIMAL(18,2),
        market_price DECIMAL(18,2), buy_price DECIMAL(18,2), fbuy_price VARCHAR(50),
        last_buy_price DECIMAL(18,2), flast_buy_price VARCHAR(50), sell_price DECIMAL(18,2),
        sell_price_pos DECIMAL(18,2), fsell_price VARCHAR(50), fsell_price_pos VARCHAR(50),
        has_variant VARCHAR(100), with_lpoint VARCHAR(100), variants STRING, store_name VARCHAR(255),
        store_url VARCHAR(255), track_inventory VARCHAR(100), max_sell_price DECIMAL(18,2),
        min_sell_price DECIMAL(18,2), max_sell_price_pos DECIMAL(18,2), min_sell_price_pos DECIMAL(18,2),
        fmax_sell_price VARCHAR(50), fmin_sell_price VARCHAR(50), fmax_sell_price_pos VARCHAR(50),
        fmin_sell_price_pos VARCHAR(50), name_sku_variant VARCHAR(50), length_dimension DECIMAL(18,2),
        width_dimension DECIMAL(18,2), high_dimension DECIMAL(18,2), weight_dimension DECIMAL(18,2),
        timestamp TIMESTAMP_NTZ, outlet_name VARCHAR(100)
    """,
    "products_combo": """
        id INT, store_id INT, name VARCHAR(255), sku VARCHAR(255), description VARCHAR(255),
        buy_price DECIMAL(18,2), fbuy_price VARCHAR(255), sell_price DECIMAL(18,2),
        sell_price_pos DECIMAL(18,2), fsell_price VARCHAR(255), fsell_price_pos VARCHAR(255),
        market_price DECIMAL(18,2), fmarket_price VARCHAR(255), comission DECIMAL(18,2),
        fcomission VARCHAR(255), loyalty_points DECIMAL(18,2), require_shipping VARCHAR(100),
        weight DECIMAL(18,4), min_order INT, max_order INT, non_taxable VARCHAR(100),
        track_inventory VARCHAR(100), stock_qty VARCHAR(255), low_stock_alert VARCHAR(255),
        accept_preorder VARCHAR(100), is_out_stock VARCHAR(100), published VARCHAR(100),
        published_date DATE, fpublished_date VARCHAR(255), pos_sell_price_dynamic VARCHAR(100),
        pos_hidden VARCHAR(100), meta_keywords VARCHAR(255), meta_description VARCHAR(255),
        photo VARCHAR(255), photo_md VARCHAR(255), photo_xs VARCHAR(255), photo_width INT, photo_height INT,
        reviewer_rating DECIMAL(18,4), reviewer_total INT, viewed INT, viewed_time TIMESTAMP_NTZ,
        copy_product_combo_id INT, status VARCHAR(100), timestamp TIMESTAMP_NTZ, outlet_name VARCHAR(100)
    """,
    "products_combo_detail": """
        id INT, store_id INT, name VARCHAR(255), sku VARCHAR(255), description VARCHAR(255),
        buy_price DECIMAL(18,2), fbuy_price VARCHAR(255), sell_price DECIMAL(18,2),
        sell_price_pos DECIMAL(18,2), fsell_price VARCHAR(255), fsell_price_pos VARCHAR(255),
        market_price DECIMAL(18,2), fmarket_price VARCHAR(255), comission DECIMAL(18,2),
        fcomission VARCHAR(255), loyalty_points DECIMAL(18,2), require_shipping VARCHAR(100),
        weight DECIMAL(18,4), min_order INT, max_order INT, non_taxable VARCHAR(100),
        track_inventory VARCHAR(100), stock_qty VARCHAR(255), low_stock_alert VARCHAR(255),
        accept_preorder VARCHAR(100), is_out_stock VARCHAR(100), published VARCHAR(100),
        published_date DATE, fpublished_date VARCHAR(255), pos_sell_price_dynamic VARCHAR(100),
        pos_hidden VARCHAR(100), meta_keywords VARCHAR(255), meta_description VARCHAR(255),
        photo VARCHAR(255), photo_md VARCHAR(255), photo_xs VARCHAR(255), photo_width INT, photo_height INT,
        reviewer_rating DECIMAL(18,4), reviewer_total INT, viewed INT, viewed_time TIMESTAMP_NTZ,
        copy_product_combo_id INT, status VARCHAR(100), items STRING, timestamp TIMESTAMP_NTZ
    """,
    "products_combo_detail_items": """
        id INT, parent_id INT, product_combo_id INT, product_id INT, product_variant_id INT, qty INT,
        view_order INT, photo_md VARCHAR(255), photo_xs VARCHAR(255), product_name VARCHAR(255),
        product_sku VARCHAR(255), product_group_name VARCHAR(255), product_variant_name VARCHAR(255),
        product_variant_sku VARCHAR(255), product_has_variant VARCHAR(100)
    """,
    "products_detail": """
        id INT, photo_md VARCHAR(255), photo_xs VARCHAR(255), name VARCHAR(255), sku VARCHAR(50),
        klasifikasi_id INT, klasifikasi VARCHAR(100), category_id INT, category_name VARCHAR(100),
        published_date DATE, fpublished_date VARCHAR(50), stock_qty DECIMAL(18,2), has_variant VARCHAR(100),
        with_lpoint VARCHAR(100), variant STRING, photos STRING, collections STRING, store_id INT,
        store_name VARCHAR(255), product_group_id INT, description STRING, notes STRING,
        market_price DECIMAL(18,2), fmarket_price VARCHAR(50), buy_price DECIMAL(18,2),
        last_buy_price DECIMAL(18,2), sell_price DECIMAL(18,2), sell_price_pos DECIMAL(18,2),
        fbuy_price VARCHAR(50), flast_buy_price VARCHAR(50), fsell_price VARCHAR(50),
        fsell_price_pos VARCHAR(50), comission DECIMAL(18,2), fcomission VARCHAR(50),
        is_comission_percentage VARCHAR(100), loyalty_points DECIMAL(18,2), condition_id VARCHAR(50),
        brand_id INT, is_featured VARCHAR(100), is_sale VARCHAR(100), is_new_release VARCHAR(100),
        is_popular VARCHAR(100), is_preorder VARCHAR(100), is_out_stock VARCHAR(100),
        is_raw_material VARCHAR(100), track_inventory VARCHAR(100), variant_label VARCHAR(255),
        default_variant_id INT, require_shipping VARCHAR(100), non_taxable VARCHAR(100),
        weight DECIMAL(18,4), fweight VARCHAR(50), min_order DECIMAL(18,2), max_order DECIMAL(18,2),
        hold_qty DECIMAL(18,2), low_stock_alert DECIMAL(18,2), photo_id INT, published VARCHAR(100),
        pos_sell_price_dynamic VARCHAR(100), pos_hidden VARCHAR(100), copy_product_id INT,
        predefined_order_notes STRING, order_with_serial VARCHAR(100), has_material VARCHAR(100),
        supplier_id INT, status VARCHAR(10), meta_keywords STRING, meta_description STRING,
        reviewer_rating DECIMAL(18,2), reviewer_total INT, viewed INT, viewed_time TIMESTAMP_NTZ,
        created_from VARCHAR(50), created_by VARCHAR(100), created_time TIMESTAMP_NTZ,
        modified_from VARCHAR(50), modified_by VARCHAR(100), modified_time TIMESTAMP_NTZ,
        modified_sync_time TIMESTAMP_NTZ, stock_sync_time TIMESTAMP_NTZ, condition_name VARCHAR(100),
        brand_name VARCHAR(100), uom VARCHAR(50), max_sell_price DECIMAL(18,2),
        min_sell_price DECIMAL(18,2), max_sell_price_pos DECIMAL(18,2), min_sell_price_pos DECIMAL(18,2),
        fmax_sell_price VARCHAR(50), fmin_sell_price VARCHAR(50), fmax_sell_price_pos VARCHAR(50),
        fmin_sell_price_pos VARCHAR(50), has_branches_stock_info VARCHAR(100), branches_stock_info STRING,
        length_dimension DECIMAL(18,2), width_dimension DECIMAL(18,2), high_dimension DECIMAL(18,2),
        weight_dimension DECIMAL(18,2), timestamp TIMESTAMP_NTZ
    """,
}

# Keys declared unique per table.
UNIQUE_KEYS = {
    "close_order": ["id", "order_no"],
    "close_order_detail": ["id"],
    "close_order_detail_orderitem": ["id"],
}

_COLUMN = re.compile(r"(\w+)\s+([A-Z_]+)(?:\((\d+)(?:,(\d+))?\))?(\s+NOT NULL)?")
_SIMPLE = {
    "STRING": T.StringType(),
    "VARCHAR": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class TableSchema:
    """A declared table: Spark schema plus text length limits and key columns."""

    name: str
    struct: T.StructType
    lengths: dict = field(default_factory=dict)
    not_null: tuple = ()

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.struct.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.struct[column].dataType


def _parse(name: str, ddl: str) -> TableSchema:
    fields, lengths, not_null = [], {}, []
    for col, kind, p, s, nn in _COLUMN.findall(ddl):
        if kind == "DECIMAL":
            dtype = T.DecimalType(int(p), int(s))
        else:
            dtype = _SIMPLE[kind]
        if kind == "VARCHAR":
            lengths[col] = int(p)
        if nn:
            not_null.append(col)
        fields.append(T.StructField(col, dtype, not nn))
    return TableSchema(name, T.StructType(fields), lengths, tuple(not_null))


TABLES = {name: _parse(name, ddl) for name, ddl in DDL.items()}


def table(name: str) -> TableSchema:
    return TABLES[name]
