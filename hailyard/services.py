"""The three taxi services and their trip record schemas."""

from dataclasses import dataclass
from enum import Enum


class FieldType(Enum):
    """Logical type of a CSV or JSON field."""

    INTEGER = "integer"
    NUMBER = "number"
    TIME = "time"
    TEXT = "text"


# Logical type and catalog description of every trip column.
TRIP_COLUMNS = {
    "vendorid": (FieldType.TEXT, "Code of the meter provider"),
    "tpep_pickup_datetime": (FieldType.TIME, "Local time at which the trip began"),
    "tpep_dropoff_datetime": (FieldType.TIME, "Local time at which the trip ended"),
    "lpep_pickup_datetime": (FieldType.TIME, "Local time at which the trip began"),
    "lpep_dropoff_datetime": (FieldType.TIME, "Local time at which the trip ended"),
    "pickup_datetime": (FieldType.TIME, "Local time at which the trip began"),
    "dropoff_datetime": (FieldType.TIME, "Local time at which the trip ended"),
    "passenger_count": (FieldType.INTEGER, "Riders on board"),
    "trip_distance": (FieldType.NUMBER, "Metered miles"),
    "ratecodeid": (FieldType.TEXT, "Code of the tariff applied"),
    "store_and_fwd_flag": (
        FieldType.TEXT,
        "Y if the cab was offline and sent the record later",
    ),
    "pulocationid": (FieldType.TEXT, "Zone where the trip began"),
    "dolocationid": (FieldType.TEXT, "Zone where the trip ended"),
    "payment_type": (FieldType.INTEGER, "Code of the way of paying, 1 to 6"),
    "trip_type": (FieldType.TEXT, "1 if hailed, 2 if dispatched"),
    "fare_amount": (FieldType.NUMBER, "Metered fare"),
    "extra": (FieldType.NUMBER, "Peak and night charges"),
    "mta_tax": (FieldType.NUMBER, "Transit tax"),
    "tip_amount": (FieldType.NUMBER, "Tip paid by card"),
    "tolls_amount": (FieldType.NUMBER, "Tolls passed on to the rider"),
    "ehail_fee": (FieldType.NUMBER, "Fee for hailing by app"),
    "improvement_surcharge": (FieldType.NUMBER, "Flat levy per trip"),
    "total_amount": (FieldType.NUMBER, "Everything charged, without cash tips"),
    "congestion_surcharge": (FieldType.NUMBER, "Levy for the congestion area"),
    "dispatching_base_num": (FieldType.TEXT, "Base that sent the car"),
    "sr_flag": (FieldType.TEXT, "Set for shared rides"),
    "affiliated_base_number": (FieldType.TEXT, "Base that the car belongs to"),
}

# Source names of columns that are not lowercase in file headers and messages.
SOURCE_COLUMN_NAMES = {
    "vendorid": "VendorID",
    "ratecodeid": "RatecodeID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
    "sr_flag": "SR_Flag",
    "affiliated_base_number": "Affiliated_base_number",
}


@dataclass(frozen=True)
class Service:
    """Metadata for a taxi service: source name, report label, timestamp columns and all columns in file order."""

    name: str
    label: str
    pickup: str
    dropoff: str
    columns: tuple[str, ...]

    @property
    def table(self) -> str:
        """Name of the raw trip table, also the prefix of the monthly filenames."""
        return f"{self.name}_tripdata"

    @property
    def kinds(self) -> dict[str, FieldType]:
        """Logical type of each column, in file order."""
        return {column: TRIP_COLUMNS[column][0] for column in self.columns}

    @property
    def header(self) -> tuple[str, ...]:
        """Column names as they appear in the source file header."""
        return tuple(SOURCE_COLUMN_NAMES.get(column, column) for column in self.columns)

    @property
    def identity(self) -> tuple[str, ...]:
        """Natural key columns that identify a metered trip during loads."""
        return ("vendorid", self.pickup, self.dropoff, "pulocationid", "dolocationid")

    def file_name(self, year: int, month: int) -> str:
        """Return the source CSV filename for the given month."""
        return f"{self.table}_{year:04d}-{month:02d}.csv"


YELLOW = Service(
    name="yellow",
    label="Yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    columns=(
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "store_and_fwd_flag",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    ),
)

GREEN = Service(
    name="green",
    label="Green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    columns=(
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "store_and_fwd_flag",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
)

FHV = Service(
    name="fhv",
    label="For-hire",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    columns=(
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "sr_flag",
        "affiliated_base_number",
    ),
)

METERED_SERVICES = (GREEN, YELLOW)
SERVICES = {service.name: service for service in (GREEN, YELLOW, FHV)}
