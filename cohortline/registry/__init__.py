"""Clinical data model: builds curated tables, timelines and patient summaries from raw forms."""

from cohortline.registry.period import DEFAULT_PERIOD, Period
from cohortline.registry.views import Registry

__all__ = ["DEFAULT_PERIOD", "Period", "Registry"]
