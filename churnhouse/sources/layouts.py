"""The seven sources in a delivery and the header aliases each one accepts."""

from churnhouse.functions.headers import SourceLayout
from churnhouse.model import DIM_POPULATION, GEOGRAPHY_COLUMNS, SERVICES

SOURCE_NAMES = (
    "core",
    "fallback",
    "demographics",
    "location",
    "population",
    "services",
    "status",
)
# Sources that contain charges and churn data, in priority order.
CORE_SOURCES = ("core", "fallback")

# Header aliases for each column, lowercased and without spaces, in priority order.
ID_ALIASES = {"customer_id": ("customerid", "customer_id", "id")}
CORE_ALIASES = {
    **ID_ALIASES,
    "monthly_charges": ("monthlycharges", "monthly_charges"),
    "total_charges": ("totalcharges", "total_charges"),
    "tenure_months": ("tenure", "tenure_months", "tenuremonths"),
    "churn_label": ("churnlabel", "churn", "churn_label"),
}
DEMOGRAPHIC_ALIASES = {
    **ID_ALIASES,
    "gender": ("gender",),
    "senior_citizen": ("seniorcitizen", "senior_citizen"),
    "partner": ("partner",),
    "dependents": ("dependents",),
    "age_group": ("agegroup", "age_group"),
}

ID_LAYOUT = SourceLayout(ID_ALIASES)
STAGING_LAYOUT = SourceLayout(CORE_ALIASES, defaults={"churn_label": "Unknown"})
_CORE_LAYOUT = SourceLayout(CORE_ALIASES, tuple(SERVICES), STAGING_LAYOUT.defaults)

# `status` is also delivered, but is not loaded into any table.
LAYOUTS = {
    "core": _CORE_LAYOUT,
    "fallback": _CORE_LAYOUT,
    "demographics": SourceLayout(DEMOGRAPHIC_ALIASES),
    "location": SourceLayout(ID_ALIASES, tuple(GEOGRAPHY_COLUMNS)),
    "population": SourceLayout(known=DIM_POPULATION.required),
    "services": SourceLayout(ID_ALIASES, tuple(SERVICES)),
}
