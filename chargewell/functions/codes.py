"""Code lists of the warehouse.

These values must match the published warehouse exactly: canton codes with
their names and regions, the fleet statistics' canton spellings, the plant
register's category codes and the warehouse's category ids.
"""

from __future__ import annotations

# Swiss cantons: (code, name, region), as seeded into regions_and_cantons.
CANTONS_AND_REGIONS = [
    ("GE", "Geneva", "Lake Geneva region"),
    ("VD", "Vaud", "Lake Geneva region"),
    ("VS", "Valais", "Lake Geneva region"),
    ("BE", "Bern", "Espace Mitteland"),
    ("SO", "Solothurn", "Espace Mitteland"),
    ("FR", "Fribourg", "Espace Mitteland"),
    ("NE", "Neuchatel", "Espace Mitteland"),
    ("JU", "Jura", "Espace Mitteland"),
    ("SG", "St. Gallen", "Eastern Switzerland"),
    ("TG", "Thurgau", "Eastern Switzerland"),
    ("AI", "Appenzell Innerrhoden", "Eastern Switzerland"),
    ("AR", "Appenzell Ausserrhoden", "Eastern Switzerland"),
    ("GL", "Glarus", "Eastern Switzerland"),
    ("SH", "Schaffhausen", "Eastern Switzerland"),
    ("GR", "Graubünden", "Eastern Switzerland"),
    ("UR", "Uri", "Central Switzerland"),
    ("SZ", "Schwyz", "Central Switzerland"),
    ("OW", "Obwalden", "Central Switzerland"),
    ("NW", "Nidwalden", "Central Switzerland"),
    ("LU", "Lucerne", "Central Switzerland"),
    ("ZG", "Zug", "Central Switzerland"),
    ("BS", "Basel-Stadt", "Northwestern Switzerland"),
    ("BL", "Basel-Landschaft", "Northwestern Switzerland"),
    ("AG", "Aargau", "Northwestern Switzerland"),
    ("ZH", "Zurich", "Zurich"),
    ("TI", "Ticino", "Ticino"),
]

# Canton names as spelled in the vehicle fleet statistics -> canton code.
FLEET_CANTON_CODES = {
    "Zürich": "ZH", "Bern": "BE", "Luzern": "LU", "Uri": "UR",
    "Schwyz": "SZ", "Obwalden": "OW", "Nidwalden": "NW",
    "Glarus": "GL", "Zug": "ZG", "Fribourg": "FR",
    "Solothurn": "SO", "Basel-Stadt": "BS", "Basel-Landschaft": "BL",
    "Schaffhausen": "SH", "Appenzell-Ausserrhoden": "AR",
    "Appenzell-Innerrhoden": "AI", "Sankt Gallen": "SG",
    "Graubünden": "GR", "Aargau": "AG", "Thurgau": "TG",
    "Ticino": "TI", "Vaud": "VD", "Valais": "VS", "Neuchâtel": "NE",
    "Genève": "GE", "Jura": "JU",
}

# National total rows of the fleet statistics.
FLEET_TOTAL_ROWS = ["Switzerland", "Confederation"]

# Plant register category codes -> names.
REGISTER_MAIN_CATEGORIES = {
    "maincat_1": "Hydroelectric power",
    "maincat_2": "Other renewable energies",
    "maincat_3": "Nuclear energy",
    "maincat_4": "Fossil fuel",
}
REGISTER_SUB_CATEGORIES = {
    "subcat_1": "Hydroelectric power",
    "subcat_2": "Photovoltaic",
    "subcat_3": "Wind energy",
    "subcat_4": "Biomass",
    "subcat_5": "Geothermal energy",
    "subcat_6": "Nuclear energy",
    "subcat_7": "Crude oil",
    "subcat_8": "Natural gas",
    "subcat_9": "Coal",
    "subcat_10": "Waste",
}

# Warehouse main categories: id -> name.
MAIN_CATEGORIES = [
    (1, "Fossil fuel"),
    (2, "Hydroelectric power"),
    (3, "Nuclear energy"),
    (4, "Other renewable energies"),
]
# Warehouse sub-categories: (id, name, main category id).
SUB_CATEGORIES = [
    (1, "Biomass", 4),
    (2, "Crude oil", 1),
    (3, "Hydroelectric power", 2),
    (4, "Natural gas", 1),
    (5, "Nuclear energy", 3),
    (6, "Photovoltaic", 4),
    (7, "Waste", 4),
    (8, "Wind energy", 4),
]

# Capacity factor per warehouse sub-category id, for estimated production.
CAPACITY_FACTORS = {1: 0.2692, 3: 0.2922, 6: 0.1005, 8: 0.1875}

# Sub-categories counted as renewable in the energy views (waste excluded).
RENEWABLE_SUB_CATEGORIES = [1, 3, 6, 8]
# Sub-categories that must carry no production estimate.
NON_PRODUCING_SUB_CATEGORIES = [2, 4, 5, 7]

# Postal directory areas outside Switzerland.
FOREIGN_POSTAL_AREAS = ["FL", "DE", "IT"]

# Traffic counting points known to lack a location.
TRAFFIC_POINTS_WITHOUT_LOCATION = [546, 642, 720, 796]

# Charge point left out of the daily occupancy fact.
EXCLUDED_DAILY_EVSES = ["+41*002*152*1"]

# Counting site type that is online-only and not a measuring point.
ONLINE_ONLY_SITE_TYPE = "nur Online"
ACTIVE_SITE_STATUS = "in Betrieb"

# The status meaning a car is connected.
OCCUPIED = "Occupied"

# Days of the observation period, divisor of the period averages.
OBSERVATION_DAYS = 28

# Distance rings (label, lower bound exclusive, upper bound inclusive) in km.
DISTANCE_RINGS = [
    ("1km", None, 1.0),
    ("1_to_2km", 1.0, 2.0),
    ("2_to_5km", 2.0, 5.0),
    ("5_to_10km", 5.0, 10.0),
]
