"""Study configuration: the names, vocabularies and constants every analysis shares.

The defaults describe a core-lab MRI volumetric export: one row per subject scan
at a visit, pass/fail quality-control (QC) flags beside the measurements they
govern, and one global flag (the *gate*) that decides whether a scan is usable
at all. Every value can be overridden for another study layout.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


def name_key(name: str) -> str:
    """Key used to match a header against a configured column name.

    Case, surrounding white space and the choice of space or underscore between
    words do not matter, so ``mrorres_imvolqc`` matches ``MRORRES IMVOLQC``.
    """
    return re.sub(r"[\s_]+", " ", str(name).strip()).upper()


@dataclass(frozen=True)
class StudyConfig:
    # Column names, matched through name_key.
    visit: str = "VISIT"
    subject: str = "SUBJID"
    gate: str = "MRORRES IMVOLQC"
    # Header prefixes (any case): measurement results and their test labels.
    measure_prefix: str = "MRORRES"
    label_prefix: str = "MRITEST"
    # Spreadsheet filler columns start with this word (any case) and are dropped.
    unnamed_prefix: str = "Unnamed"

    # Pass/fail vocabulary, matched against the whole trimmed, lower-cased cell.
    pass_words: tuple[str, ...] = ("passed", "ok", "true", "1", "y", "yes")
    fail_words: tuple[str, ...] = ("failed", "false", "0", "n", "no")
    missing_words: tuple[str, ...] = ("", "na", "n/a", "nan", "-", "--", ".")

    # Flag stems renamed after the QC suffix is removed.
    stem_renames: tuple[tuple[str, str], ...] = (("HLHQ", "HLH"),)
    # Extra matches for a stem: (stem, codes containing any of, codes starting with any of).
    stem_aliases: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
        ("WLWBV", ("WLLWBV",), ()),
        ("HLH", (), ("HLLH", "HLRH")),
    )

    # Display names of the known flags in the pass-rate report, by header.
    flag_names: tuple[tuple[str, str], ...] = (
        ("MRORRES IMVOLQC", "Volumetric Suitability"),
        ("MRORRES WLWBVQC", "LEAP Whole Brain"),
        ("MRORRES VLLVQC", "LEAP Lateral Ventricles"),
        ("MRORRES HLHQCC", "LEAP Hippocampus"),
        ("MRORRES MTLLQC", "LEAP Medial Temporal Lobe"),
        ("MRORRES PTIVQC", "ASF or pTIV"),
    )

    # Visits reported by the pass-rate analysis, in report order (exact match).
    rate_visits: tuple[str, ...] = ("Screening", "Week52", "Week80")
    # Visits listed first by the statistics and outlier analyses, if present.
    preferred_visits: tuple[str, ...] = ("Screening", "Week52", "Week80", "SFU1")
    # Default visit selection of the distribution analysis.
    distribution_visits: tuple[str, ...] = ("Screening", "Week52", "Week80")
    # Text a missing visit becomes before normalisation (it then reads 'Nan').
    missing_visit: str = "nan"

    # Outliers lie strictly beyond mean +/- sigma * sample SD.
    sigma: float = 3.0
    # Whiskers reach the furthest value within whisker * IQR of the box.
    whisker: float = 1.5
    # Dot overlay: Gaussian horizontal jitter and its seed.
    jitter_sd: float = 0.08
    seed: int = 42
    # Size of the default measure selection of the distribution analysis.
    default_measures: int = 6
    # Axis unit when a plotted visit contains the baseline word, or is a follow-up visit.
    baseline_word: str = "Screening"
    baseline_unit: str = "Volume (mm³)"
    followup_visits: tuple[str, ...] = ("Week52", "Week80")
    followup_unit: str = "Volume Atrophy Percent (%)"

    # Relative accuracy of approximate quantiles (rank error about 1 / accuracy).
    approx_accuracy: int = 10000
    # Largest number of (measure, visit) groups joined by broadcast; beyond it a
    # shuffle join is used.
    broadcast_groups: int = 200_000

    def flag_label(self, header: str) -> str:
        names = {name_key(k): v for k, v in self.flag_names}
        return names.get(name_key(header), header)


DEFAULT = StudyConfig()
