"""Declared schemas of the launch documents and the warehouse tables.

Documents are read under a declared schema, never inferred: inference costs a pass over the data,
sorts fields by name and types all-null fields as string.
"""

from __future__ import annotations

# The nested launch document as the upstream API returns it.
FAIRINGS_DDL = "struct<reused:boolean,recovery_attempt:boolean,recovered:boolean,ships:array<string>>"
LINKS_DDL = ("struct<patch:struct<small:string,large:string>,reddit:struct<campaign:string,launch:string>,"
             "webcast:string,article:string,wikipedia:string>")
CORE_DDL = ("struct<core:string,flight:bigint,gridfins:boolean,legs:boolean,reused:boolean,"
            "landing_attempt:boolean,landing_success:boolean,landing_type:string,landpad:string>")
FAILURE_DDL = "struct<time:bigint,altitude:bigint,reason:string>"

LAUNCH_DOC_DDL = ", ".join([
    "id string", "name string", "date_utc string", "date_unix bigint", "date_local string",
    "date_precision string", "flight_number bigint", "rocket string", "success boolean",
    "launchpad string", "static_fire_date_utc string", "static_fire_date_unix bigint", "net boolean",
    "`window` bigint", "auto_update boolean", "tbd boolean", "launch_library_id string",
    "upcoming boolean", "details string", f"fairings {FAIRINGS_DDL}", f"links {LINKS_DDL}",
    f"cores array<{CORE_DDL}>", f"failures array<{FAILURE_DDL}>", "payloads array<string>",
])

# The 18 columns of the launches table, in table order: the document's scalar fields with id
# renamed to launch_id.
LAUNCH_COLUMNS = [
    "launch_id", "name", "date_utc", "date_unix", "date_local", "date_precision", "flight_number",
    "rocket", "success", "launchpad", "static_fire_date_utc", "static_fire_date_unix", "net", "window",
    "auto_update", "tbd", "launch_library_id", "upcoming",
]

# The seven normalised tables, in the order they are produced and published.
TABLE_NAMES = ["launches", "details", "cores", "fairings", "links", "failures", "payloads"]

# Warehouse launches table: the 18 columns with dates as timestamps without zone.
WAREHOUSE_LAUNCHES_DDL = ", ".join([
    "launch_id string", "name string", "date_utc timestamp_ntz", "date_unix bigint",
    "date_local string", "date_precision string", "flight_number bigint", "rocket string",
    "success boolean", "launchpad string", "static_fire_date_utc timestamp_ntz",
    "static_fire_date_unix bigint", "net boolean", "`window` bigint", "auto_update boolean",
    "tbd boolean", "launch_library_id string", "upcoming boolean",
])

WAREHOUSE_CORES_DDL = ", ".join([
    "core string", "flight bigint", "gridfins boolean", "legs boolean", "reused boolean",
    "landing_attempt boolean", "landing_success boolean", "landing_type string", "landpad string",
    "launch_id string",
])
