"""Domain constants for the traffic counting network: calendar, metrics and cantons."""

BULLETIN_YEAR = 2025
FEED_YEAR = BULLETIN_YEAR + 1

MONTHS = tuple(range(1, 13))
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# A bulletin row has one column per month plus the published annual average.
MONTH_COLUMNS = tuple(f"adt_{month:02d}" for month in MONTHS)
VALUE_COLUMNS = (*MONTH_COLUMNS, "annual_avg")

# The nine published metrics and their dashboard labels. ADT is the average daily traffic; a station
# is considered to exist only if it has an ADT row.
METRIC_LABELS = {
    "ADT": "Average Daily Traffic (all days)",
    "AWT": "Average Weekday Traffic (Mon–Fri)",
    "ADT Tu-Th": "Average Traffic (Tue–Thu)",
    "ADT Sa": "Average Saturday Traffic",
    "ADT Su": "Average Sunday Traffic",
    "ADT HV": "Heavy Vehicles (all days)",
    "ADT HGV": "Heavy Goods Vehicles (trucks)",
    "AWT HV": "Heavy Vehicles (weekdays)",
    "AWT HGV": "Heavy Goods Vehicles (weekdays)",
}
METRICS = tuple(METRIC_LABELS)

# English canton names used as dashboard labels.
CANTON_NAMES = {
    "VD": "Vaud",
    "GE": "Geneva",
    "VS": "Valais",
    "NE": "Neuchâtel",
    "FR": "Fribourg",
    "JU": "Jura",
    "BE": "Berne",
    "ZH": "Zurich",
    "AG": "Aargau",
    "LU": "Lucerne",
    "TI": "Ticino",
    "SG": "St. Gallen",
    "GR": "Graubünden",
    "SO": "Solothurn",
    "BS": "Basel-Stadt",
    "BL": "Basel-Landschaft",
    "TG": "Thurgau",
    "SH": "Schaffhausen",
    "ZG": "Zug",
}

# "The region" refers to Romandy, the French-speaking cantons.
REGION_CANTONS = ("VD", "GE", "NE", "FR", "JU", "VS")

# Model families, simplest first. This order breaks ties between models.
MODEL_TYPES = LINEAR, FOREST, BOOSTING = (
    "LinearRegression",
    "RandomForest",
    "GradientBoosting",
)
