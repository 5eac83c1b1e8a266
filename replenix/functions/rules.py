"""Business constants: keyword lists, weights and defaults of the rules.

They are defaults of function arguments, never hidden inside logic; every
operator that uses one accepts a replacement.
"""

# Product-class keywords, tested on the lower-cased SKU id in this order.
STAPLE_KEYWORDS = ("mealie", "rice", "sugar", "flour", "bread")
SEASONAL_KEYWORDS = ("tomato", "onion", "potato", "cabbage", "fruit")
# Forecast horizon in days by product class; other classes use the default.
CLASS_HORIZON_DAYS = {"staples": 45, "seasonal": 21}
DEFAULT_HORIZON_DAYS = 30

# Demand multiplier of a holiday window by exact holiday name; others get 1.2.
HOLIDAY_IMPACT = {"New Year": 1.5, "Independence Day": 2.0, "Christmas": 2.5}
DEFAULT_HOLIDAY_IMPACT = 1.2

# Weekend demand factor for Friday and Saturday sales.
WEEKEND_FACTOR = 1.4

# Prior ensemble weights by product category: (trend_seasonal, sarima, tsb).
CATEGORY_WEIGHTS = {
    "Staple": (0.6, 0.3, 0.1),
    "Beverage": (0.7, 0.2, 0.1),
    "Snack": (0.7, 0.2, 0.1),
    "Household": (0.5, 0.4, 0.1),
    "Personal Care": (0.4, 0.3, 0.3),
    "Bakery": (0.8, 0.1, 0.1),
}
DEFAULT_CATEGORY_WEIGHTS = (0.6, 0.3, 0.1)
WEIGHTED_MODELS = ("trend_seasonal", "sarima", "tsb")

# Normal quantile of the 0.95 service level (statistics.NormalDist().inv_cdf(0.95)).
Z_95 = 1.6448536269514722

# Unit cost used to value stock when no cost column is given.
UNIT_COST = 5.0

# Fallbacks of the rule-of-thumb reorder policy for SKUs without a usable supplier.
UNKNOWN_SUPPLIER = "Unknown Supplier"
DEFAULT_LEAD_TIME = 7
DEFAULT_MOQ = 50
DEFAULT_MIN_STOCK = 10
DEFAULT_AVG_DEMAND = 5.0
COVER_DAYS = 14

# Categories whose stock expires.
PERISHABLE_CATEGORIES = ("Bakery", "Dairy", "Produce")
# SKU id substrings of essential goods, and their stock floor.
ESSENTIAL_PATTERN = "COOKOIL|CANDLES|SALT"
ESSENTIAL_FLOOR = 5
# Critical SKUs watched for zero-sales days.
CRITICAL_SKUS = ("MEALIE_ROLLER_5KG", "COOKOIL_SUNFLOWER_2L", "BREAD_WHITE_700G")

# MAPE target of the model leaderboard, in percent.
MAPE_TARGET = 15.0
