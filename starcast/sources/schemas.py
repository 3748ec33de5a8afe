"""Explicit schemas for the input tables. Schema inference is never used."""

USERS = """
    user_id string, average_stars double, review_count bigint, useful bigint, funny bigint,
    cool bigint, fans bigint, compliment_note bigint, compliment_hot bigint
"""
BUSINESSES = """
    business_id string, business_name string, city string, stars double, review_count bigint,
    latitude double, longitude double, is_open bigint, categories string,
    attributes map<string, string>, hours map<string, string>
"""
CHECKINS = "line_no bigint, business_id string, time_slots map<string, bigint>"
TIPS = "business_id string, user_id string, posted_at timestamp_ntz, likes bigint, tip_text string"
PHOTOS = "photo_id string, business_id string, motif string, caption string"
RATINGS = "line_no bigint, user_id string, business_id string, stars double"
DELIVERY_LINES = (
    "line_no bigint, delivery_id bigint, file_name string, line_text string"
)
