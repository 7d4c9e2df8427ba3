"""Fixed lookup tables of the vehicle claim encoding.

Each table maps a range label, matched exactly (case and spaces included), to
the representative number used as a feature. Several values are deliberate
choices rather than true midpoints; they are part of the feature definition.
"""

# Driver and policy-holder age bands -> representative age; other labels -> 35.
AGE_BANDS = {
    "16 to 17": 16.5, "18 to 20": 19, "21 to 25": 23, "26 to 30": 28, "31 to 35": 33,
    "36 to 40": 38, "41 to 50": 45.5, "51 to 65": 58, "over 65": 70,
}
AGE_BAND_DEFAULT = 35

# Vehicle price bands -> representative price; other labels -> 30000.
VEHICLE_PRICE = {
    "less than 20000": 15000, "20000 to 29000": 24500, "30000 to 39000": 34500,
    "40000 to 59000": 49500, "60000 to 69000": 64500, "more than 69000": 80000,
}
VEHICLE_PRICE_DEFAULT = 30000

# Vehicle age labels -> years; other labels -> 4.
VEHICLE_AGE = {
    "new": 0, "2 years": 2, "3 years": 3, "4 years": 4, "5 years": 5, "6 years": 6,
    "7 years": 7, "more than 7": 10,
}
VEHICLE_AGE_DEFAULT = 4

# Days from policy start to accident, and to claim -> days; other labels -> 45.
POLICY_DAYS = {"none": 0, "1 to 7": 4, "8 to 15": 11.5, "15 to 30": 22.5, "more than 30": 45}
POLICY_DAYS_DEFAULT = 45

# Past claims -> count; other labels -> 0.
PAST_CLAIMS = {"none": 0, "1": 1, "2 to 4": 3, "more than 4": 6}
PAST_CLAIMS_DEFAULT = 0

# Supplements -> count; other labels -> 0.
SUPPLEMENTS = {"none": 0, "1 to 2": 1.5, "3 to 5": 4, "more than 5": 7}
SUPPLEMENTS_DEFAULT = 0

# Address change before the claim -> years; other labels -> 0.
ADDRESS_CHANGE = {"no change": 0, "under 6 months": 0.25, "1 year": 1, "2 to 3 years": 2.5,
                  "4 to 8 years": 6}
ADDRESS_CHANGE_DEFAULT = 0

# Number of cars on the policy -> count; other labels -> 1.
NUMBER_OF_CARS = {"1 vehicle": 1, "2 vehicles": 2, "3 to 4": 3.5, "5 to 8": 6.5, "more than 8": 10}
NUMBER_OF_CARS_DEFAULT = 1

# Month names -> 1..12 (other values -> 6); weekday names -> 1..7 (other values -> 3).
MONTHS = {"Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Jun": 6, "Jul": 7, "Aug": 8,
          "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12}
MONTH_DEFAULT = 6
WEEKDAYS = {"Monday": 1, "Tuesday": 2, "Wednesday": 3, "Thursday": 4, "Friday": 5,
            "Saturday": 6, "Sunday": 7}
WEEKDAY_DEFAULT = 3
WEEKEND = ("Saturday", "Sunday")
