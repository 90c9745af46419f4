"""riskmart: credit-risk data pipelines on Spark DataFrames.

Monthly loan, applicant and activity snapshots are landed (bronze), cleaned
(silver) and turned into a label store and a point-in-time feature store
(gold).  On top of the stores the package trains and selects default models
with Spark MLlib, scores applicants in batch and monitors AUC, calibration and
score drift.  Every step is a DataFrame -> DataFrame operator that runs over
any number of months and models in one Spark plan.
"""

__version__ = "0.1.0"
