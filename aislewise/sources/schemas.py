"""Declared schemas of the input tables. Timestamps are timezone-naive and in UTC."""

SCHEMAS = {
    # One row per delivery zone.
    "zones": """
        zone_id bigint, region_id bigint, zone_name string, time_zone string, pickup_orders bigint,
        pickup_sites array<struct<site_no: int, pickup_orders: bigint>>
    """,
    # Daily demand estimates. Rows with deleted_ind 'N' are active; multiple active rows for a day are additive.
    "zone_days": """
        zone_id bigint, local_date date, fulfilled int, lost_demand double, demand double,
        forecast double, supply_state string, deleted_ind string,
        hourly array<struct<local_hour: int, fulfilled: int, lost: double>>
    """,
    # JSON records of the feeds in FEED_FIELDS. Rows with the same record_id are duplicates.
    "zone_feeds": """
        record_id bigint, zone_id bigint, feed string, observed_at timestamp_ntz,
        logged_at timestamp_ntz, payload string
    """,
    # Orders, due at window_ends_at. Rows with the same order_id are duplicates.
    "deliveries": """
        order_id bigint, zone_id bigint, user_id bigint, delivery_type string, workflow_state string,
        created_at timestamp_ntz, window_starts_at timestamp_ntz, window_ends_at timestamp_ntz,
        delivered_at timestamp_ntz, amount double,
        trip struct<
            retailer_id: bigint, fulfillment: string, started_at: timestamp_ntz, ended_at: timestamp_ntz,
            basket: array<struct<item_id: bigint, department: string, quantity: double>>
        >,
        ride struct<
            start_lng: double, start_lat: double, end_lng: double, end_lat: double,
            start_epoch: bigint, duration: double
        >
    """,
    # One row per customer.
    "accounts": """
        user_id bigint, created_at timestamp_ntz, email string, phone string, gender string,
        receive_emails boolean, sign_in_count int, orders_count int, active_days int,
        cancellations array<timestamp_ntz>
    """,
    # One row per stage of a storefront visit, with no primary key. lost_estimate ranges from 0 to 1.
    "visits": """
        user_id bigint, visit_date date, visit_hour int, zone_id bigint, retailer_id bigint,
        user_type string, stage string, lost_estimate double, converted boolean
    """,
    # Browsing sessions with local times as strings. Rows with the same visit_token are duplicates.
    "pickup_sessions": """
        visit_token string, session_date date, zone_id bigint, site_no int, user_id bigint,
        start_time string, end_time string, event_count int, cart_items int, express_ind int,
        wait_minutes double, offers array<struct<wait_minutes: double, offered: int>>,
        reached_checkout int, placed_order int
    """,
    # One row per applicant; first_trip_date is the activation date.
    "shoppers": """
        shopper_id bigint, city string, signup_os string, channel string, signup_date date,
        check_date date, vehicle_date date, vehicle_year int, first_trip_date date,
        minutes_per_item double, late_share double, recent_hours double, incidents int,
        top_rated_share double,
        work_days array<struct<work_date: date, batches: int, zone_batches: int, running_batches: int>>
    """,
    # One row per night offered for booking.
    "listing_nights": """
        row_id bigint, listing_id string, night date, market string, room_type string,
        requested boolean, instant_book boolean, price double, cleaning_fee double, guests int,
        minimum_nights int, reviews int, page_views double, image_score double, occupancy double,
        click_score double, nearby_price double
    """,
    # One row per store. In arrays of dated entries, a later entry overrides an earlier one with the same date.
    "stores": """
        store_id bigint, postal_code string,
        scores array<struct<
            effective: date, staffing: double, turnover: double, recruiting: double,
            unemployment: double, pay_gap: double, county: double, acceptance: double, applicants: double
        >>,
        headcount array<int>, leavers array<int>,
        voluntary_headcount array<int>, voluntary_leavers array<int>,
        trading_days array<struct<
            trade_date: date, hours_text: string, net_sales: double, labor_hours: double
        >>
    """,
    # Foot traffic per door counter and local hour, with two third-party forecasts of in_count.
    "store_traffic": """
        store_id bigint, counter_id bigint, traffic_date string, sale_hour int, in_count int,
        out_count int, provider_a double, provider_b double
    """,
    # One row per date; comparable_date is the matching day a year earlier.
    "calendar_days": """
        cal_date date, comparable_date date, holiday string, observed_holiday string,
        promo1_name string, promo1_channel string, promo2_name string, promo2_channel string,
        promo3_name string, promo3_channel string,
        holiday_markets array<string>, peak_markets array<string>
    """,
}

# JSON payload schema of each feed in zone_feeds. A string field accepts any JSON value as text.
FEED_FIELDS = {
    "capacity": "capacity_on string",
    "lost": "lost double",
    "batching": """
        run_type string, simulation_id string, eligible double,
        work_summary struct<working: double>, with_batches double
    """,
    "wait": "supply_ratio double, median_wait double",
    "weather": "precip_type string, precip_rate double",
    "weather_forecast": """
        period string, precip_type string, precip_rate double, probability double, summary string
    """,
}
