"""Data lake layout: zone paths, file and table names, and schemas."""

from dataclasses import dataclass

# Raw zone folders, and the file names and format used by the publishers.
CATALOGUE_FOLDER = "catalogue"
ACCIDENT_FOLDER = "gouv_accidents"
CHARACTERISTICS_FILE = "caracteristiques.csv"
PLACES_FILE = "lieux.csv"
VEHICLES_FILE = "vehicules.csv"
USERS_FILE = "usagers.csv"
ACCIDENT_SEPARATOR = ";"
FUEL_FOLDER = "gouv_fuel"
FUEL_ARCHIVE = "data.zip"
PRICE_FILE = "PrixCarburants_instantane.xml"
SENSOR_FOLDER = "sensors"
SENSOR_FILES_GLOB = f"{SENSOR_FOLDER}/*/sensor_data.csv"
SENSOR_EXTRACT = "sensor_data"

# Formatted zone tables.
ACCIDENTS_CLEAN = "accidents_clean"
FUEL_CLEAN = "fuel_clean"
ROAD_USERS = "road_users"
STATION_DIRECTORY = "station_directory"

# Columns selected from the characteristics file, mapped to their formatted zone names.
COLUMN_RENAMES = {
    "dep": "department",
    "mois": "month",
    "lum": "lighting",
    "atm": "weather",
}

# Usage zone outputs.
FINAL_OUTPUT = "final_output"
FINAL_OUTPUT_JSON = "final_output_json"

# Department search index.
RISK_INDEX = "department_risk"

SCHEMAS = {
    ACCIDENTS_CLEAN: "num_acc bigint, department string, month int, lighting int, weather int",
    FUEL_CLEAN: "department string, avg_fuel_price double",
    FINAL_OUTPUT: (
        "department string, total_accidents bigint, avg_weather_score double, avg_fuel_price double"
    ),
    RISK_INDEX: (
        "department string, total_accidents int, avg_fuel_price float, risk_category string"
    ),
}


def quarantine(zone: str, name: str) -> str:
    """Return the quarantine path for input rejected by a job in ``zone``."""
    return f"{zone}/quarantine/{name}"


@dataclass(frozen=True)
class Lake:
    """Zone paths under a common root, which may be any path or URI that Spark can write to."""

    root: str

    @property
    def raw(self) -> str:
        """Path to unmodified source files."""
        return f"{self.root}/raw"

    @property
    def landing(self) -> str:
        """Path to manifests and reports for transfers into and out of the raw zone."""
        return f"{self.root}/landing"

    @property
    def unpacked(self) -> str:
        """Path to archive members extracted from delivered files during a refresh."""
        return f"{self.root}/unpacked"

    @property
    def formatted(self) -> str:
        """Path to cleaned, typed tables."""
        return f"{self.root}/formatted"

    @property
    def usage(self) -> str:
        """Path to outputs for analysts and dashboards."""
        return f"{self.root}/usage"

    @property
    def search(self) -> str:
        """Path to search indexes, stored as bulk files."""
        return f"{self.root}/search"

    @property
    def risk_index(self) -> str:
        """Path to the bulk files of the department search index."""
        return f"{self.search}/{RISK_INDEX}"

    @property
    def accident_index(self) -> str:
        """Path to the bulk files of the accident-level search index."""
        return f"{self.search}/accidents"
