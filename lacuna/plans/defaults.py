"""Default request parameters of the jobs.

The period, target, dataset and category below name a typical request: the
resident-population indicator of the national development compendium, which
is present for most entities, in 2015.
"""

PERIOD = 2015
TARGET = "ndx-PO.RES.TOTL"
DATASET = "ndx"
CATEGORY = "Economy"
ENTITY_CLUSTERS = 5
SURVEY_MAX_K = 10
# Scheme names of the imputation service's feature-selection options.
SCHEMES = ("MANUAL", "AFS", "PCA")
# Seconds reported for a scheme that has no logged run.
DEFAULT_RUNTIME_SECONDS = 120.0
