"""Parameters of the escapement estimate, with the values the estimate is defined by.

Every operator takes these as keyword arguments, so a caller can run the same
plan for another network, species or set of arrays.
"""

from __future__ import annotations

import datetime as _dt

# Season treated as "this season" and the day the in-season data stops.
CURRENT_SEASON = 2026
AS_OF_DATE = _dt.date(2026, 8, 20)
# Retrieval time of the in-season download, as wall-clock time in SNAPSHOT_ZONE.
SNAPSHOT_LOCAL_TIME = _dt.datetime(2026, 8, 20, 14, 0, 0)
SNAPSHOT_ZONE = "America/Boise"
SNAPSHOT_ID_FORMAT = "yyyyMMdd_HHmmss"

# Landing time up to which the earlier of two compared snapshots holds reads, in the same zone.
COMPARED_LOCAL_TIME = _dt.datetime(2026, 7, 17, 14, 0, 0)

SPECIES = "Chinook"

# The dam that all fish pass on their way up; its arrays see every one.
DAM_NODE = "GRA"

# Nodes whose visitors count as fish that reached the basin (ingest filter).
BASIN_NODES = (
    "ESS_D", "ESS_U", "JOHNSC", "ZEN_D", "ZEN_U", "LAKEC", "SFG",
    "KRS", "KRS_D", "KRS_U", "KNOXB", "MCCA", "SALSFW", "STR",
)
# Trap and weir nodes recoded to the STR node after compression.
STR_RECODE = {"MCCA": "STR", "SALSFW": "STR"}

# Arrays that are estimated, reported, and the upstream arrays left out of estimates.
ESTIMATE_NODES = ("SFG", "KRS", "KRS_D", "KRS_U", "STR", "ESS_D", "ESS_U", "ZEN_D", "ZEN_U")
REPORT_NODES = ("SFG", "KRS_D", "ESS_D", "ZEN_D")
UPSTREAM_NODES = ("KRS_U", "ESS_U", "ZEN_U")

# Marking sites kept by the expansion: the dam trap and the hatchery.
MARK_SITES = ("LGRLDR", "MCCA")

# Dam trapping/tagging rate; dam-tagged fish expand by its inverse.
LGR_TRAP_RATE = 0.186
# Older estimator: sampling fraction of wild fish and the extra hatchery subsample.
LGR_SAMPLE_RATE = 0.20
LGR_HOR_SUBSAMPLE_RATE = 0.25

# Fork-length cut-offs in mm: below JACK is ocean age 1, below ADULT_2SALT age 2, else 3.
JACK_CUTOFF_MM = 580
ADULT_2SALT_CUTOFF_MM = 815

# Release-group labels.
MCCALL_INTEGRATED = "McCall - Integrated"
MCCALL_SEGREGATED = "McCall - Segregated"
LGRLDR_GROUP = "LGRLDR"

# Run timing: the arrays compared, the year every date is moved into, and the
# arrays and sites the older timing work pooled.
TIMING_NODES = ("SFG", "KRS_D")
TIMING_MARK_SITES = ("LGRLDR", "MCCA")
TIMING_REL_SITES = ("LGRLDR", "KNOXB")
CALENDAR_YEAR = 2020
POOLED_TIMING_NODES = ("SFG", "KRS")

# Passage percentiles of the older timing work.
PASSAGE_PERCENTILES = (("p01", 0.01), ("p10", 0.10), ("p25", 0.25), ("p50", 0.50),
                       ("p75", 0.75), ("p90", 0.90), ("p99", 0.99))

# Arrays of the capture-history matrix.
HISTORY_NODES = ("SFG", "KRS", "KRS_D", "KRS_U", "STR", "ESS_D", "ESS_U", "ZEN_D", "ZEN_U")

# Older estimator: the mainstem arrays that it counted and estimated.
MAINSTEM_NODES = ("SFG", "KRS_D", "KRS_U", "STR")

# Arrays whose silent days are looked for.
WATCHED_NODES = ("SFG", "KRS", "KRS_D", "KRS_U", "ESS_D", "ESS_U", "ZEN_D", "ZEN_U")

# Tag rate per release group used to turn missed tags into missed fish.
OUTAGE_TAG_RATES = {"LGRLDR": 0.186}

# Days in a time slice; the reads of one tag and slice are compressed together.
SLICE_DAYS = 1 / 24
# The same for a tag's whole life, which has fewer events.
LIFE_SLICE_DAYS = 30.0
