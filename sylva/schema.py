"""Column names, value ranges and class list of the land-cover tables."""

from __future__ import annotations

# The ten terrain measurements, in table order.
MEASUREMENTS = [
    "Elevation",
    "Aspect",
    "Slope",
    "Horizontal_Distance_To_Hydrology",
    "Vertical_Distance_To_Hydrology",
    "Horizontal_Distance_To_Roadways",
    "Hillshade_9am",
    "Hillshade_Noon",
    "Hillshade_3pm",
    "Horizontal_Distance_To_Fire_Points",
]

# One-hot flag families: area i is wilderness code i-1, soil type i is soil code i-1.
WILDERNESS_FLAGS = [f"Wilderness_Area_{i}" for i in range(1, 5)]
SOIL_FLAGS = [f"Soil_Type_{i}" for i in range(1, 41)]

LABEL = "Cover_Type"
KEY = "sample_id"

# Columns of the parcel feed, which is read as a stream.
FEED_SCHEMA = "feed_id bigint, received_at timestamp, observed_at timestamp, site_code string, " + ", ".join(
    f"{c} int" for c in MEASUREMENTS + WILDERNESS_FLAGS + SOIL_FLAGS
)

PARCEL_LABEL_SCHEMA = "label_id bigint, feed_id bigint, labelled_at timestamp, Cover_Type int"

# Collapsed category codes of the two flag families.
WILDERNESS = "wilderness"
SOIL = "soil"
FLAG_GROUPS = {WILDERNESS: WILDERNESS_FLAGS, SOIL: SOIL_FLAGS}

# The 54 one-hot features and the 12 collapsed features.
ONEHOT_FEATURES = MEASUREMENTS + WILDERNESS_FLAGS + SOIL_FLAGS
COLLAPSED_FEATURES = MEASUREMENTS + [WILDERNESS, SOIL]

# The 55 positions of a raw survey CSV line.
SURVEY_COLUMNS = ONEHOT_FEATURES + [LABEL]

# Declared cover classes. Probability vectors are indexed by class number, so
# they carry one slot more than the largest class and slot 0 stays 0.
CLASSES = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
NUM_CLASS_SLOTS = 8

# Plausible value range of each measurement (inclusive); readings outside are faults.
MEASUREMENT_RANGES = {
    "Elevation": (1, 9000),
    "Aspect": (0, 360),
    "Slope": (0, 90),
    "Horizontal_Distance_To_Hydrology": (0, 50000),
    "Vertical_Distance_To_Hydrology": (-5000, 5000),
    "Horizontal_Distance_To_Roadways": (0, 50000),
    "Hillshade_9am": (0, 255),
    "Hillshade_Noon": (0, 255),
    "Hillshade_3pm": (0, 255),
    "Horizontal_Distance_To_Fire_Points": (0, 50000),
}

# Canonical spelling of registry stages; the log may use other letter cases.
STAGES = ["None", "Staging", "Production", "Archived"]
