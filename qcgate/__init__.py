"""qcgate: quality-gated analysis of repeated measurements on Apache Spark.

Start from ``qcgate.sources.tables.load_results`` (or ``qcgate.study.Study``
over any DataFrame), then use the operators in ``qcgate.operators``.
"""

from qcgate.config import DEFAULT, StudyConfig
from qcgate.sources.tables import load_results
from qcgate.study import Study, ValidationError

__all__ = ["DEFAULT", "Study", "StudyConfig", "ValidationError", "load_results"]
