"""DuckDB SQL for the expected results of the individual workload metric queries."""

from costloom.queries.workloads_sql import UNSCOPED_USAGE, figure

M365_TENANTS = figure("m365", "tenants")
M365_LICENSED_USERS = figure("m365", "licensed_users")
M365_ACTIVE_USERS = figure("m365", "active_users")
EXCHANGE_USAGE = figure("exchange", "active", "gib")
ONEDRIVE_USAGE = figure("onedrive", "active", "gib")
SHAREPOINT_USAGE = figure("sharepoint", "active", "gib")
GROUPS_ACTIVE = figure("groups", "active")
GROUPS_STORAGE = figure("groups", "gib")
PUBLIC_FOLDER_USAGE = figure("public_folders", "active", "gib")
GOOGLE_TENANTS = figure("google", "tenants")
GOOGLE_LICENSED_USERS = figure("google", "licensed_users")
GOOGLE_ACTIVE_USERS = figure("google", "active_users")
GMAIL_USAGE = figure("gmail", "active", "gib")
GDRIVE_USAGE = figure("gdrive", "active", "gib")
SHARED_DRIVE_USAGE = figure("shared_drives", "active", "gib")
ENDPOINT_TENANTS = figure("endpoint", "tenants")
ENDPOINT_LICENSED_USERS = figure("endpoint", "licensed_users")
ENDPOINT_ACTIVE_USERS = figure("endpoint", "active_users")
ENDPOINT_ACTIVE_DEVICES = figure("endpoint", "active_devices")
ENDPOINT_STORAGE = figure("endpoint", "gib")
DEVICE_USAGE_UNSCOPED = (
    f"SELECT active, gib FROM ({UNSCOPED_USAGE}) WHERE subject = 'device'"
)
RESOURCE_USAGE_UNSCOPED = f"SELECT * FROM ({UNSCOPED_USAGE}) WHERE subject != 'device'"
