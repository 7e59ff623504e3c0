"""Plain pandas versions of the visit rules, written row by row for clarity.

They serve as an independent check of the Spark operators on small inputs.
"""

from __future__ import annotations

import pandas as pd

BASIN = {"ESS_D", "ESS_U", "JOHNSC", "ZEN_D", "ZEN_U", "LAKEC", "SFG", "KRS", "KRS_D", "KRS_U",
         "KNOXB", "MCCA", "SALSFW", "STR"}
MARKS = ["mark_site", "mark_date", "mark_rear_type_name", "rel_site", "rel_date", "length", "flags"]


def clean(reads: pd.DataFrame, antennas: pd.DataFrame) -> pd.DataFrame:
    r = reads.rename(columns={"spawn_year": "spawn_yr"})
    r = r[r.tag_code.notna() & r.obs_time.notna()]
    r = r.sort_values(["obs_id", "landed_at", "extract_id"]).drop_duplicates("obs_id", keep="first")
    amap = {(a.site_code, a.antenna_id): a.node for a in antennas.itertuples()}
    r = r.copy()
    r["node"] = [amap.get((s, a), s) for s, a in zip(r.site_code, r.antenna_id)]
    return r


def compress(r: pd.DataFrame, max_minutes=None) -> pd.DataFrame:
    rows = []
    r = r.sort_values(["species", "spawn_yr", "tag_code", "obs_time", "obs_id"])
    for key, g in r.groupby(["species", "spawn_yr", "tag_code"], sort=False):
        slot, cur, prev = 0, None, None
        for row in g.itertuples():
            new = (prev is None or row.node != prev.node or row.event_type_name != prev.event_type_name
                   or (max_minutes is not None
                       and (row.obs_time - prev.obs_time).total_seconds() > max_minutes * 60))
            if new:
                if cur is not None:
                    rows.append(cur)
                slot += 1
                travel = None if prev is None else (row.obs_time - prev.obs_time).total_seconds() / 86400
                cur = dict(species=key[0], spawn_yr=key[1], tag_code=key[2], node=row.node,
                           event_type_name=row.event_type_name, slot=slot, n_dets=0,
                           min_det=row.obs_time, max_det=row.obs_time, travel_time=travel)
            cur["n_dets"] += 1
            cur["max_det"] = row.obs_time
            prev = row
        rows.append(cur)
    v = pd.DataFrame(rows)
    v["duration"] = (v.max_det - v.min_det).dt.total_seconds() / 86400
    return v


def ingest(reads: pd.DataFrame, antennas: pd.DataFrame) -> pd.DataFrame:
    r = clean(reads, antennas)
    v = compress(r)
    first = r.sort_values(["obs_time", "obs_id"]).groupby(["species", "spawn_yr", "tag_code"]).head(1)
    v = v.merge(first[["species", "spawn_yr", "tag_code"] + MARKS], on=["species", "spawn_yr", "tag_code"])
    basin = v[v.node.isin(BASIN)][["species", "spawn_yr", "tag_code"]].drop_duplicates()
    v = v.merge(basin, on=["species", "spawn_yr", "tag_code"])
    v["node"] = v.node.replace({"MCCA": "STR", "SALSFW": "STR"})
    return v
