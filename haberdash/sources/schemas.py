"""Declared schemas for the shop tables. Timestamps are UTC and monetary values use exact types."""

ADDRESS = "struct<line1:string, line2:string, city:string, postal_code:string, country:string>"

SHIPPING_INFO = """struct<
    first_name:string, last_name:string, email:string, phone:string, address:string,
    address_line2:string, city:string, postal_code:string, country:string, has_address:boolean,
    address_type:string, is_valid:boolean, delivery_type:string>"""

PAYMENT_DATA = f"""struct<
    payment_intent_id:string, customer_email:string, customer_address:{ADDRESS},
    payment_method:string, delivery_type:string>"""

TABLES = {
    "brands": "id bigint, name string, description string, logo_url string",
    "categories": "id bigint, name string, description string",
    "shop_users": """
        id bigint, username string, email string, first_name string, last_name string,
        is_admin boolean,
        notification_settings struct<
            email:boolean, push:boolean, marketing:boolean, security:boolean>,
        created_at timestamp""",
    "discount_codes": """
        id bigint, code string, discount_type string, discount_value decimal(10,2),
        active boolean, max_uses int, usage_count int, expires_at timestamp""",
    "shop_products": """
        id bigint, source_table string, store_type string, name string, description string,
        price decimal(10,2), old_price decimal(10,2), category_id bigint, brand_id bigint,
        brand string, image_url string, images array<string>, variants string,
        tags array<string>, details array<string>, featured boolean, active boolean,
        is_new boolean, sku string, store_reference string, material string, weight int,
        dimensions string, action_type string, stock_status string, season string,
        last_stock_update timestamp, created_at timestamp, updated_at timestamp""",
    "product_variants": """
        id bigint, source_table string, product_id bigint, size string, color string, stock int,
        price decimal(10,2), active boolean""",
    "shop_orders": f"""
        id bigint, user_id bigint, order_number string, total_amount decimal(10,2),
        status string, payment_status string, shipping_info {SHIPPING_INFO},
        payment_data {PAYMENT_DATA}, customer_info struct<email:string, address:{ADDRESS}>,
        shipping_method string, discount_code string, discount_amount decimal(10,2),
        tracking_number string, carrier string, refund_id string, created_at timestamp""",
    "order_items": """
        id bigint, order_id bigint, product_id bigint, corner_product_id bigint,
        sneakers_product_id bigint, minots_product_id bigint, product_name string, quantity int,
        price decimal(10,2), variant_info struct<size:string, color:string>,
        return_status string, return_quantity int, return_reason string, admin_comment string,
        is_refunded boolean""",
    "product_feedback": """
        id bigint, kind string, user_id bigint, product_id bigint, corner_product_id bigint,
        is_corner_product boolean, rating int, review_text string, created_at timestamp""",
    "provider_objects": """
        object_id string, object_type string, active boolean, product_key string, name string,
        parent_id string, variant_id bigint, unit_amount bigint, code string,
        percent_off decimal(10,2), amount_off bigint, created_at timestamp""",
    "payment_events": "seq bigint, received_at timestamp, body string",
    "shop_requests": """
        seq bigint, received_at timestamp, kind string, user_id bigint, order_id bigint,
        source_table string, product_id bigint,
        entries array<struct<
            product_id:bigint, source_table:string, order_item_id:bigint, pos:int, size:string,
            color:string, quantity:int, approved:boolean, note:string>>,
        args struct<
            shipping_method:string, discount_code:string, status:string, tracking_number:string,
            carrier:string, refund_id:string, note:string, size:string, color:string,
            email:string, username:string, quantity:int, rating:int>,
        product struct<
            name:string, description:string, store_reference:string, images:string,
            price:decimal(10,2), old_price:decimal(10,2), active:boolean, featured:boolean>,
        criteria struct<
            term:string, store_type:string, brand:string, sort_by:string, direction:string,
            category_id:bigint, brand_id:bigint, min_price:decimal(10,2),
            max_price:decimal(10,2), featured:boolean, page:int, page_size:int>""",
    "addresses": """
        id bigint, user_id bigint, street string, city string, postal_code string, country string,
        created_at timestamp""",
    "collections": """
        id bigint, name string, description string, image_url string, link_url string,
        badge string, brand_id bigint, sort_order int, is_active boolean, created_at timestamp""",
    "archives": """
        id bigint, title string, description string, category string, date timestamp,
        active boolean, image_paths array<string>""",
    "service_requests": """
        seq bigint, received_at timestamp, kind string, user_id bigint, order_id bigint,
        entries array<struct<order_item_id:bigint, quantity:int, approved:boolean, note:string>>,
        args struct<
            status:string, tracking_number:string, carrier:string, refund_id:string, note:string>,
        target_user_id bigint, address_id bigint, review_id bigint, session_id string,
        is_admin boolean, setting string,
        profile struct<username:string, email:string, first_name:string, last_name:string>,
        settings struct<email:boolean, push:boolean, marketing:boolean, security:boolean>,
        address struct<street:string, city:string, postal_code:string, country:string>,
        review struct<rating:int, text:string>,
        brand_id bigint, category_id bigint, collection_id bigint, archive_id bigint,
        product_id bigint, variant_id bigint, label struct<name:string, description:string>,
        collection struct<
            name:string, description:string, image_url:string, link_url:string, badge:string,
            sort_order:int, is_active:boolean>,
        fields array<string>,
        archive struct<
            title:string, description:string, category:string, date:timestamp, active:boolean>,
        image_paths array<string>,
        variant struct<
            size:string, color:string, stock:int, price:decimal(10,2), active:boolean>""",
}
