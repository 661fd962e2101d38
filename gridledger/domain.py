"""Key columns, sentinel values and report defaults shared across the library."""

from datetime import date

GENERATOR_KEY = ["plant_id", "gen_id"]
FACT_KEY = ["plant_id", "report_month", "fuel_id"]
PLANT_MONTH_KEY = ["plant_id", "report_month"]

# Arrival order is the delivery sequence number, then the record's position within the delivery.
ARRIVAL_ORDER = ["seq", "record_no"]
CHRONOLOGICAL_ORDER = ["report_month", *ARRIVAL_ORDER]

# Values that have a special meaning in the feeds and the warehouse tables.
UNKNOWN_COUNTY = "NA"
SUBTOTAL_FUEL = "ALL"
STORAGE = "Storage"
UNCLASSIFIED = "Unclassified"
EXPECTED_UNITS = "megawatthours"
CLIPPED_GROSS = "999999.99"
IN_SERVICE_STATUSES = ("OP",)
AVAILABLE_STATUSES = ("OP", "SB")

# Default balancing authorities for generators missing one: one for Hawaii, one for other states.
ISLAND_STATE = "HI"
ISLAND_AUTHORITY = "HECO"
UNKNOWN_AUTHORITY = "UNKNOWN"

# Default parameters for the standard reports.
REPORT_YEAR = 2021
REPORT_DATE = date(2021, 12, 1)
REPORT_FUEL = "OOG"
REPORT_LIMIT = 10
