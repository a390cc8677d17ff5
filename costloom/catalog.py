"""Domain constants for cloud billing data, usage files and the license database."""

from dataclasses import dataclass

# Service names as they appear in the billing data, keyed by report column.
S3 = "Amazon Simple Storage Service"
ENTERPRISE_SUPPORT = "AWS Support (Enterprise)"
SERVICE_CATEGORIES = {
    "s3": S3,
    "dynamodb": "Amazon DynamoDB",
    "ec2": "Amazon Elastic Compute Cloud - Compute",
    "rds": "Amazon Relational Database Service",
}

# Record types of billing lines.
USAGE_CHARGE_TYPE = "Usage"
CREDIT_CHARGE_TYPES = ("Credit", "Refund")
FEE_CHARGE_TYPES = ("Support_fee", "Upfront_reservation_fee")
DISCOUNT_CHARGE_TYPES = ("Enterprise Discount Program Discount",)

# Billing labels for standard and instant-retrieval archive storage.
STANDARD_STORAGE_GROUPS = (
    "S3: Storage - Standard",
    "S3: Storage - Standard Infrequent Access",
)
ARCHIVE_OPERATION = "GlacierInstantRetrievalStorage"
ARCHIVE_USAGE_TYPES = (
    "AFS1-TimedStorage-GIR-ByteHrs",
    "APE1-TimedStorage-GIR-ByteHrs",
    "APN1-TimedStorage-GIR-ByteHrs",
    "APN2-TimedStorage-GIR-ByteHrs",
    "APS1-TimedStorage-GIR-ByteHrs",
    "APS2-TimedStorage-GIR-ByteHrs",
    "APS3-TimedStorage-GIR-ByteHrs",
    "CAN1-TimedStorage-GIR-ByteHrs",
    "EU-TimedStorage-GIR-ByteHrs",
    "EUC1-TimedStorage-GIR-ByteHrs",
    "EUN1-TimedStorage-GIR-ByteHrs",
    "EUW2-TimedStorage-GIR-ByteHrs",
    "EUW3-TimedStorage-GIR-ByteHrs",
    "SAE1-TimedStorage-GIR-ByteHrs",
    "TimedStorage-GIR-ByteHrs",
    "TimedStorage-GIR-SmObjects",
    "UGW1-TimedStorage-GIR-ByteHrs",
    "USE2-TimedStorage-GIR-ByteHrs",
    "USE2-TimedStorage-GIR-SmObjects",
    "USW1-TimedStorage-GIR-ByteHrs",
    "USW2-TimedStorage-GIR-ByteHrs",
)

# Required usage file headers, keyed by target column.
USAGE_HEADERS = {
    "customer_state": "Customer State",
    "customer_type": "Customer Type",
    "licensed_users": "Licensed Users",
    "active_users": "Users with at least 1 device",
    "used_storage_gb": "Storage_Used_In_GB",
    "s3_usage_gb": "S3_Usage_In_GB",
}
# Optional usage file headers.
CUSTOMER_HEADERS = {"id_text": "Customer ID", "customer_name": "Customer Name"}
USAGE_MEASURES = ("licensed_users", "active_users", "used_storage_gb", "s3_usage_gb")
USAGE_TOTALS = ("eval_count", "paid_count", *USAGE_MEASURES)
ACTIVE_STATES = ("Expiring soon", "Active", "Created")

# A regular usage file is named <deployment>_Complete_Report_<yyyy-MM-dd>.csv.
USAGE_FILE_INFIX = "_Complete_Report_"


@dataclass(frozen=True)
class Product:
    """A licensed product and the columns that describe it."""

    name: str
    expiry_column: str
    seats_column: str
    seat_state_column: str | None = None


M365 = Product("m365", "m365_license_expiry", "total_m365_users", "m365_license_state")
GOOGLE = Product(
    "google", "google_license_expiry", "total_google_users", "google_license_state"
)
ENDPOINT = Product("endpoint", "timelimit", "total_device_users")
APP_PRODUCTS = (M365, GOOGLE)
PRODUCTS = (*APP_PRODUCTS, ENDPOINT)

# Cloud app workloads in report order, mapped to the product that licenses them.
APP_WORKLOADS = {
    "exchange": M365,
    "onedrive": M365,
    "sharepoint": M365,
    "teams": M365,
    "groups": M365,
    "public_folders": M365,
    "gmail": GOOGLE,
    "gdrive": GOOGLE,
    "shared_drives": GOOGLE,
}

# Device platform names as stored in the database. Cloud apps map to their workload.
APP_PLATFORMS = {
    "Office 365 Exchange Online": "exchange",
    "Office 365 OneDrive": "onedrive",
    "G Suite Gmail": "gmail",
    "G Suite Google Drive": "gdrive",
}
ENDPOINT_PLATFORMS = ("win32", "darwin", "linux2", "ios", "android", "windows8")

# Customer-owned app resource kinds mapped to their workload. Group size stats have no owner.
WORKLOAD_BY_KIND = {
    "site": "sharepoint",
    "team": "teams",
    "conversation_stat": "teams",
    "public_folder": "public_folders",
    "shared_drive": "shared_drives",
}
GROUP_STAT_KINDS = ("group_metadata_stat", "planner_stat", "gmb_stat")
