"""Constants and defaults of the rail emissions inventory.

Every value here is a parameter of some operator; operators take them as
keyword arguments that default to these values, so a run for another state,
another year range or another programme only changes arguments.
"""

from __future__ import annotations

# Analysis window and base year of the fuel survey.
FIRST_YEAR = 2011
LAST_YEAR = 2050
BASE_YEAR = 2019

# State handled by the inventory: postal code for links, FIPS code for yards.
STATE_AB = "TX"
STATE_FIPS = 48
EXPECTED_COUNTY_COUNT = 254

# Network code to network group.
NETWORK_GROUPS = {
    "M": "Freight",
    "I": "Freight",
    "S": "Freight",
    "O": "Industrial",
    "Y": "Yard",
    "Z": "Transit",
    "R": "Other",
    "A": "Other",
    "X": "Other",
    "F": "Other",
    "T": "Other",
}
KEPT_NETWORK_GROUPS = ["Freight", "Industrial", "Yard"]
LINE_HAUL = "Fcat"  # fuel category of Freight track
SWITCHING = "IYcat"  # fuel category of Industrial and Yard track

# Owner and trackage-right columns that name the carriers of a link.
OPERATOR_COLUMNS = [
    "rrowner1",
    "rrowner2",
    "rrowner3",
    "trkrghts1",
    "trkrghts2",
    "trkrghts3",
    "trkrghts4",
    "trkrghts5",
    "trkrghts6",
    "trkrghts7",
    "trkrghts8",
    "trkrghts9",
]

# Carrier rules.
CARRIER_RENAMES = {"TRE": "TREX"}  # old code -> current code
DROPPED_CARRIERS = ["NS"]
DART_COUNTY = 48121  # DART runs only in this county
CLASS_I = "Class I"
CLASS_III = "Class III"
PASSENGER = "Passenger"
COMMUTER = "Commuter"
FREIGHT_SERIES_GROUPS = [CLASS_I, CLASS_III]
PASSENGER_SERIES_GROUPS = [PASSENGER, COMMUTER]
# Carriers whose network groups are audited, with the groups they may use.
EXPECTED_CARRIER_DOMAINS = {
    "AMTK": ["Freight"],
    "DART": ["Freight"],
    "TREX": ["Freight", "Industrial", "Yard"],
}

# Source classification codes and their level-4 descriptions.
SCC_CLASS_I = "2285002006"
SCC_CLASS_III = "2285002007"
SCC_PASSENGER = "2285002008"
SCC_COMMUTER = "2285002009"
SCC_YARD = "2285002010"
SCC_CATEGORIES = {
    "2285002006": "Line Haul Locomotives: Class I Operations",
    "2285002007": "Line Haul Locomotives: Class II / III Operations",
    "2285002008": "Line Haul Locomotives: Passenger Trains (Amtrak)",
    "2285002009": "Line Haul Locomotives: Commuter Lines",
    "2285002010": "Yard Locomotives",
}
YARD_CATEGORY = "Yard Locomotives"
NON_YARD_SCCS = [SCC_CLASS_I, SCC_CLASS_III, SCC_PASSENGER, SCC_COMMUTER]
# Report order of the categories.
CATEGORY_ORDER = [
    "Line Haul Locomotives: Class I Operations",
    "Line Haul Locomotives: Class II / III Operations",
    "Line Haul Locomotives: Passenger Trains (Amtrak)",
    "Line Haul Locomotives: Commuter Lines",
    "Yard Locomotives",
]

# Published rate fleets -> SCC categories.
FLEET_CATEGORIES = {
    "large_line_haul": ["Line Haul Locomotives: Class I Operations"],
    "small_rr": ["Line Haul Locomotives: Class II / III Operations"],
    "passenger_commuter": [
        "Line Haul Locomotives: Passenger Trains (Amtrak)",
        "Line Haul Locomotives: Commuter Lines",
    ],
    "large_switch": ["Yard Locomotives"],
}
LAST_RATE_YEAR = 2040  # rates of this year are repeated to LAST_YEAR

# Sector of the expected-pollutant matrix that holds locomotives.
LOCOMOTIVE_SECTOR = "Mobile - Locomotives"
XYLENES_NAME = "Xylenes"
XYLENES_CODE = "1330207"

# Closed-form factors, grams per gallon.
CO2_CARBON_G_PER_GAL = 2778.0
CO2_OXIDATION = 0.99
CO2_PER_C = 44.0 / 12.0
CO2_G_PER_GAL = CO2_CARBON_G_PER_GAL * CO2_OXIDATION * CO2_PER_C  # 10084.14
CO_LINE_HAUL = 1.28 * 20.8  # Class I, passenger, commuter
CO_SMALL_RR = 1.28 * 18.2  # Class II / III
CO_YARD = 1.83 * 15.2
NH3_LB_PER_GAL = 1.83e-04
GRAMS_PER_POUND = 453.592
NH3_G_PER_GAL = NH3_LB_PER_GAL * GRAMS_PER_POUND
SO2_FUEL_DENSITY_TERM = 0.1346 * 23809.5  # fuel mass term of the sulfur balance
SO2_CONVERSION = 0.97
SO2_PER_S = 64.0 / 32.0
SULFUR_PPM_BEFORE = 500.0
SULFUR_PPM_AFTER = 15.0
SULFUR_SWITCH_YEAR = 2012  # first year at the lower sulfur content

# Ratios of derived pollutants.
PM25_PER_PM10 = 0.97
VOC_PER_HC = 1.053
LEAD_CODE = "7439921"
LEAD_PER_PM10 = 8.405e-05
PM10_DESCRIPTION = "PM10 Primary (Filt + Cond)"

# Unit conversion.
GRAMS_PER_US_TON = 907185.0
DAYS_PER_YEAR = 365.0

# Fuel programme (low-emission diesel): NOX cut in the listed counties.
PROGRAMME_NOX_CUT_PCT = 6.2
PROGRAMME_FACTOR = 1 - PROGRAMME_NOX_CUT_PCT / 100
EXPECTED_PROGRAMME_COUNTIES = 110
PROGRAMME_MEASURE_CODE = "30"

# Report pollutants, in column order; lead is shown under its name.
REPORT_POLLUTANTS = ["VOC", "CO", "NOX", "SO2", "NH3", "PM10-PRI", "PM25-PRI", "Lead"]
# Pollutants with an ozone-day row in nonpoint staging and in point staging.
NONPOINT_O3D_POLLUTANTS = ["CO", "NH3", "NOX", "PM10-PRI", "PM25-PRI", "SO2", "VOC"]
POINT_O3D_POLLUTANTS = ["NOX", "CO", "VOC"]
# Pollutants drawn on the map layers.
LAYER_POLLUTANTS = ["CO", "NOX", "PM10-PRI", "PM25-PRI", "SO2", "VOC", "CO2"]
LAYER_YEARS = [2019, 2020]
HOT_COUNTY = 48201
CARRIER_REPORT_POLLUTANTS = ["CO", "NOX", "PM10-PRI", "PM25-PRI", "SO2", "VOC", "NH3", "CO2"]

# Calculation method codes of the submission, by pollutant.
# Largest difference between a written document and the inventory, as a part of the inventory's tons.
DOCUMENT_TOLERANCE = 1e-5
VERIFIED_YEAR = 2020
# Where the factors come from, written beside each record's calculation method.
SOURCE_OF_FACTORS = "EPA-420-F-09-025, Emission Factors for Locomotives"
SOURCES = {
    "7439921": "State locomotive inventory and trends 2008-2040, report of August 2015",
    "NH3": "EIIP, Area Sources of Ammonia, table III-6",
    "NOX": SOURCE_OF_FACTORS + "; low-emission diesel considered",
}
SOURCE_OF_SPECIATION = "EPA speciation profiles"
METHOD_13_POLLUTANTS = ["7439921", "NH3"]
METHOD_8_POLLUTANTS = ["CO", "CO2", "NOX", "PM10-PRI", "PM25-PRI", "SO2", "VOC"]
# The 45 speciated HAP codes accepted with method 5.
METHOD_5_POLLUTANTS = [
    "100414",
    "106990",
    "107028",
    "108883",
    "110543",
    "120127",
    "123386",
    "129000",
    "1330207",
    "1746016",
    "18540299",
    "191242",
    "193395",
    "19408743",
    "205992",
    "206440",
    "207089",
    "208968",
    "218019",
    "3268879",
    "35822469",
    "39001020",
    "50000",
    "50328",
    "51207319",
    "53703",
    "540841",
    "56553",
    "57117314",
    "57117416",
    "57117449",
    "57653857",
    "67562394",
    "70648269",
    "71432",
    "72918219",
    "7439965",
    "7439976",
    "7440020",
    "7440382",
    "75070",
    "83329",
    "85018",
    "86737",
    "91203",
]
SUBMISSION_UNIT = "TON"
STAGING_METHOD = "8"
POINT_OPERATING_TYPE = "R"
POINT_SCC = "28500201"  # yard locomotives as a point source
EMISSIONS_TYPE = "X"
SUBMISSION_CATEGORY = "Nonpoint"

# Tolerances of the audits.
MIX_TOLERANCE = 1e-9
RELATIVE_TOLERANCE = 1e-6
NETWORK_MIX_TOLERANCE = 0.2
SUBMISSION_FUEL_TOLERANCE = 0.10

# Names of the delivered text files in the source-file table.
PROGRAMME_COUNTIES_FILE = "programme_counties.csv"
GRANT_REGIONS_FILE = "grant_regions.json"
PROJECTION_FILE = "projection.csv"
EXPECTED_POLLUTANTS_FILE = "expected_pollutants.csv"
POLLUTANT_LABELS_FILE = "pollutant_labels.csv"
SCC_CROSSWALK_FILE = "scc_crosswalk.csv"
PRIOR_SUBMISSION_FILE = "prior_submission_2019.xml"
