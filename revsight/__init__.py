"""Review-integrity and data-quality lakehouse jobs on Apache Spark.

The package lands raw review feeds with lineage, conforms them into a clean
silver layer with a quarantine, scores catalog-driven quality rules, derives
behavioural features, evaluates versioned risk rules and publishes marts,
reports, anomaly scores and governance audits.  Every operator is a function
from DataFrames to DataFrames; Catalyst plans the work.

Risk scores prioritise reviews for human investigation.  They are not
probabilities and they are not findings of fraud.
"""

from revsight.context import RunContext

__all__ = ["RunContext"]
