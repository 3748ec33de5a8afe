"""A small dataset of edge cases. All records, including the malformed lines, are synthetic."""

from datetime import datetime

NAN = float("nan")


def make_business(key, **overrides):
    return {"business_id": key, "city": "Ash", "stars": 3.0, "is_open": 1, **overrides}


def make_weekly_hours(*time_ranges):
    """Build an opening hours map whose day keys are not in alphabetical order."""
    days = [
        "Wednesday",
        "Monday",
        "Tuesday",
        "Friday",
        "Thursday",
        "Sunday",
        "Saturday",
    ]
    return dict(zip(days, time_ranges, strict=False))


USERS = [
    ("u1", 4.0, 30, 9, 2, 4, 1, 3, 0),
    ("u2", 2.5, 4, 0, 0, 0, 0, 0, 0),
    ("u3", 3.0, 1, 1, 0, 0, 0, 0, 1),
    ("u4", None, None, None, None, None, None, None, None),
    (' "u,5" ', 3.04, 2, 0, 0, 0, 0, 0, 0),
]

BUSINESSES = [
    make_business(
        "b1",
        stars=4.5,
        review_count=120,
        latitude=36.1,
        longitude=-115.2,
        categories="Restaurants, Pizza, Bars",
        attributes={
            "RestaurantsPriceRange2": " 3 ",
            "BusinessAcceptsCreditCards": "True",
            "RestaurantsTakeOut": "true",
            "RestaurantsDelivery": " True",
            "WiFi": "free",
            "Alcohol": "full_bar",
            "GoodForMeal": "{'breakfast': False, 'lunch': True, 'dinner':True, \"brunch\": True}",
        },
        hours=make_weekly_hours("8:30-22:0", "9:0 - 22:0", "10-2:0"),
    ),
    make_business(
        "b2", stars=2.0, review_count=3, is_open=0, latitude=NAN, longitude=7.5
    ),
    make_business(
        "b3",
        categories="Bars,Restaurants",
        attributes={},
        hours=make_weekly_hours("0:0-0:0"),
    ),
    make_business(
        "b4",
        city="Birch",
        categories="Pizza,\tRestaurants,\xa0Cafés\u2003",
        attributes={
            "WiFi": "u'free'",
            "HasTV": None,
            "GoodForKids": "TRUE",
            "Alcohol": None,
        },
        hours=make_weekly_hours("7:0-21:0", "8:0-22:0"),
    ),
    make_business(
        "b5",
        stars=None,
        categories="",
        attributes={"RestaurantsPriceRange2": "1e0", "wifi": "free", "Alcohol": ""},
        hours=make_weekly_hours("18:0-23:0", "18:0-2:0"),
    ),
    make_business(
        "b6", city=None, categories="Restaurants", attributes={"WiFi": "paid"}, hours={}
    ),
    make_business(
        "b7",
        is_open=None,
        categories=" ",
        attributes={"RestaurantsPriceRange2": "2.5", "GoodForKids": "True\n"},
        hours=make_weekly_hours("Closed", None, "", "9am-5pm"),
    ),
    make_business(
        "b8",
        categories="bars,,bars",
        attributes={"RestaurantsPriceRange2": "NaN"},
        hours=make_weekly_hours(
            "9:0-",
            "10:30",
            "20:0-26:0",
            "-17:5",
            "8:60-9:0-10:0",
            "0:0-24:0",
            "1:2:3-24:01",
        ),
    ),
]

CHECKINS = [
    (40, "b4", {"Sun-9": 4}),
    (
        1,
        "b1",
        {
            "Fri-18": 5,
            "Fri-19": 2,
            "Sat-1": 7,
            "Mon-3": 0,
            "Friday-1": 9,
            "Tue-1": None,
        },
    ),
    (2, "b3", {}),
    (3, "b4", {"Mon-8": 1, "Mon-9": 1}),
    (4, "b5", {"Mon-8": 1}),
    (5, "b5", None),
    (6, None, {"Mon-8": 1}),
    (7, "b9", {"Mon-8": 1}),
    (9000, "b6", {"Sun": 2, "Wed-1-2": 1, "Thu-2": -3}),
]

TIPS = [
    ("b1", "u1", datetime(2021, 1, 31, 23, 59, 59), 0, "fine"),
    ("b1", "u1", datetime(2021, 1, 31, 23, 59, 59), 0, "fine"),
    ("b3", None, datetime(2021, 2, 1), None, 'two\nlines, "quoted"'),
    ("b9", "u2", None, 1, None),
    ("B1", "u2", datetime(2024, 12, 1), 1, ""),
    (None, "u2", datetime(2022, 5, 5), 1, ""),
]

PHOTOS = [
    ("p1", "b1", "dish", ""),
    *[("p2", "b5", None, None)] * 3,
    (None, None, None, None),
]

RATINGS = [
    (1, "u1", "b1", 5.0),
    (2, "u1", "b2", 2.0),
    (3, "u1", "b9", 1.0),
    (5, "u2", "b3", 3.0),
    (8, "u9", "b1", 4.0),
    (9, "u3", "b1", None),
    (10, None, "b1", 4.0),
    (11, "u4", None, 4.0),
    (12, "u4", "b5", 4.0),
    (13, "u4", "b5", 4.0),
    (14, "u4", "b5", 1.0),
    (15, "u1 ", "b1", 1.0),
    (-4, ' "u,5" ', "b4", 2.5),
]

HOLDOUT = [
    (70, "u1", "b3", 5.0),
    (2, "u1", "b3", 3.0),
    (3, "u3", "b1", 4.75),
    (4, "u9", "b1", 1.0),
    (5, "u2", "b9", 1.0),
    (6, None, None, 3.0),
    (7, "u4", "b5", None),
    (8, ' "u,5" ', "b8", 8.0),
    (9, "", "b4 ", 2.0),
]

_DELIVERY_FILES = [
    (
        1,
        "user.json",
        ['{"user_id": "u1", "average_stars": 1, "fans": 7}', " \t", '{"user_id": "'],
    ),
    (
        1,
        "user.json",
        ['{"user_id": "u7"}', '{"user_id": "u2", "fans": 1.0}', '{"user_id": 7}'],
    ),
    (2, "user.json", ['{"user_id": "u7", "cool": 2}', '{"user_id": "u7", "cool": 3}']),
    (
        1,
        "tip.json",
        ['{"business_id": "b10"}', '{"business_id": "b10"}', "[]", "null", "{}"],
    ),
    (
        1,
        "business.json",
        ['{"business_id": "b2", "hours": "n/a"}', '{"business_id": "b1"} x'],
    ),
    (
        2,
        "business.json",
        ['{"business_id": "b1", "attributes": {"HasTV": "True", "a": null}}'],
    ),
    (
        2,
        "business.json",
        ['{"business_id": "b9", "hours": {"Tuesday": "9-20", "Monday": "9-21"}}'],
    ),
    (
        2,
        "business.json",
        ['{"business_id": "b10", "categories": "Tea,Tea,Tea,Tea", "stars": 4}'],
    ),
    (
        1,
        "checkin.json",
        ['{"business_id": "b6", "time": {"Mon-1": 1}}', '{"business_id": "b1"}'],
    ),
    (
        2,
        "checkin.json",
        ['{"business_id": "b4", "time": "n/a"}', '{"business_id": ""}'],
    ),
    (2, "photo.json", ['{"business_id": "b3", "time": 3, "motif": [1]}']),
    (2, "notes.txt", ["not a file of ours"]),
    (
        1,
        "train.csv",
        ["", "stars,note,business_id,user_id", '4,"a,b",b1,u1', ",,b1, u1", "4,,,u1"],
    ),
    (
        1,
        "train.csv",
        ["stars,note,business_id,user_id", "four,,b1,u1", "4,b1,u1", '4,,b1,"u1'],
    ),
    (2, "train.csv", ["user_id,business_id", "u1,b1"]),
    (
        1,
        "holdout.csv",
        ['"user_id","business_id"', '"u""1",b1', '"u""1",b1', "u1,b1,4"],
    ),
    (2, "holdout.csv", ["member,business_id,stars", "u1,b1,4"]),
    (3, "holdout.csv", [" "]),
]
_LINES = [
    (delivery, name, text)
    for delivery, name, texts in _DELIVERY_FILES
    for text in texts
]
DELIVERY_LINES = [(100 + 2 * index, *line) for index, line in enumerate(_LINES)][::-1]

TABLES = {
    "user_profiles": USERS,
    "businesses": BUSINESSES,
    "checkins": CHECKINS,
    "tips": TIPS,
    "photos": PHOTOS,
    "train_ratings": RATINGS,
    "holdout_pairs": HOLDOUT,
    "delivery_lines": DELIVERY_LINES,
}
