"""DuckDB SQL equivalent of ``snapshot_link_validation``."""

_FOREIGN_KEYS_BY_TARGET = {
    "patron": ("circulation.usr", "hold_request.usr", "usr_setting.usr"),
    "org_unit": (
        "circulation.circ_lib",
        "hold_request.pickup_lib",
        "patron.home_ou",
        "call_number.owning_lib",
    ),
    "item_copy": (
        "circulation.target_copy",
        "hold_request.current_copy",
        "hold_copy_map.target_copy",
    ),
    "hold_request": ("hold_copy_map.hold",),
    "circulation": ("circulation.parent_circ",),
    "call_number": ("item_copy.call_number",),
    "record_entry": ("call_number.record",),
}

SNAPSHOT_LINK_VALIDATION_SQL = "\nUNION ALL".join(
    f"""
SELECT '{fk}' AS link, count(*) AS rows_checked, count(*) - count({fk}) AS null_refs,
       count({fk}) FILTER (target.id IS NULL) AS broken_refs,
       count(DISTINCT {fk}) FILTER (target.id IS NULL) AS missing_ids
FROM {fk.split(".")[0]} LEFT JOIN {target} target ON target.id = {fk}"""
    for target, fks in _FOREIGN_KEYS_BY_TARGET.items()
    for fk in fks
)
