"""Generic DataFrame operators used by the jobmart plans."""

from jobmart.operators.latest import greatest_per_key
from jobmart.operators.percentiles import histogram_percentiles
from jobmart.operators.ranking import global_rank, top_k, top_k_per_group

__all__ = ["global_rank", "greatest_per_key", "histogram_percentiles", "top_k", "top_k_per_group"]
