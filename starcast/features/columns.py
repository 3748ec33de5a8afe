"""Feature column names and ordering."""

# Number of most frequent categories that get a flag column.
CATEGORY_COUNT = 10
CATEGORY_FLAGS = tuple(f"category_{rank}" for rank in range(1, CATEGORY_COUNT + 1))

# The model's inputs, in the column order of the exported matrix.
MODEL_FEATURES = (
    *"""
    average_stars user_review_count useful funny cool fans
    business_stars business_review_count is_open compliment_note compliment_hot
    price_range accepts_cards takeout reservations delivery breakfast lunch dinner
    outdoor_seating has_tv good_for_kids good_for_groups wifi latitude longitude price_range_raw
    checkin_slots opening_time closing_time days_open delivery_2 takeout_2 tip_count photo_count
    """.split(),
    *CATEGORY_FLAGS,
)

# The columns of the persisted business table. The model does not use brunch or wheelchair.
BUSINESS_FEATURES = (
    *"""
    business_stars business_review_count is_open
    price_range accepts_cards takeout reservations delivery breakfast lunch dinner brunch
    wheelchair outdoor_seating has_tv good_for_kids good_for_groups wifi price_range_raw
    delivery_2 takeout_2 latitude longitude
    checkin_slots opening_time closing_time days_open tip_count photo_count
    """.split(),
    *CATEGORY_FLAGS,
)

# The model's inputs, grouped by source.
FEATURE_GROUPS = {
    "user": """
        average_stars user_review_count useful funny cool fans compliment_note compliment_hot
    """.split(),
    "business": [
        "business_stars",
        "business_review_count",
        "is_open",
        "latitude",
        "longitude",
    ],
    "hours": ["opening_time", "closing_time", "days_open"],
    "activity": ["checkin_slots", "tip_count", "photo_count"],
    "categories": list(CATEGORY_FLAGS),
    "attributes": """
        price_range accepts_cards takeout reservations delivery breakfast lunch dinner
        outdoor_seating has_tv good_for_kids good_for_groups wifi price_range_raw
        delivery_2 takeout_2
    """.split(),
}
