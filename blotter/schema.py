"""Names and schemas of the input tables."""

EXTRACTS = ("incidents_a", "incidents_b")

INCIDENT_COLUMNS = (
    "dr_no",
    "date_rptd",
    "date_occ",
    "time_occ",
    "area_cd",
    "area_name",
    "rpt_dist_no",
    "crm_class",
    "crm_cd",
    "crm_cd_desc",
    "mocodes",
    "vict_age",
    "vict_sex",
    "vict_descent",
    "premis_desc",
    "weapon_desc",
    "status_desc",
    "address",
    "lat",
    "lon",
)

LOOKUP_COLUMNS = {
    "zip_income": ("zip_code", "community", "estimated_median_income"),
    "police_stations": ("division", "x", "y", "address"),
    "descent_codes": ("vict_descent", "vict_descent_full"),
}


def _string_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in columns)


INCIDENT_SCHEMA = _string_schema(INCIDENT_COLUMNS)
_BLOCK_SCHEMA = (
    "block_id bigint, comm string, city string, zcta10 string, "
    "pop_2010 bigint, housing10 bigint, geom string"
)

SCHEMAS = {
    "incidents_a": INCIDENT_SCHEMA,
    "incidents_b": INCIDENT_SCHEMA,
    "incident_feed": (
        f"feed_id bigint, op string, changed_at timestamp, received_at timestamp, {INCIDENT_SCHEMA}"
    ),
    "extract_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "census_blocks": _BLOCK_SCHEMA,
    "draft_blocks": f"{_BLOCK_SCHEMA}, properties string",
    "block_files": "file_id bigint, file_name string, delivered_at timestamp, body string",
    **{name: _string_schema(columns) for name, columns in LOOKUP_COLUMNS.items()},
}
