"""The two asset kinds and where each one's data lives.

An event or mapping row names its asset by (asset_kind, asset_id). Aircraft
and component numbers come from separate sequences and may be equal, so
asset_kind is part of every key and every join on assets.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class AssetKind:
    code: str  # value of asset_kind in events, mappings and rules
    asset_table: str  # the fleet table holding the assets
    id_column: str  # asset number column in the fleet and request tables
    requests_table: str  # the request log for this kind


AC = AssetKind("AC", "aircraft", "aircraftno_i", "aircraft_requests")
ROTABLE = AssetKind("ROTABLE", "component", "psn", "component_requests")
KINDS = (AC, ROTABLE)

# Event type written and read by the document jobs; other types belong to
# other maintenance programs and are ignored.
DOCUMENT_EVENT_TYPE = "DO"


def kind(code: str) -> AssetKind:
    for k in KINDS:
        if k.code == code:
            return k
    raise ValueError(f"unknown asset kind {code!r}; expected AC or ROTABLE")
