"""Model registry and selection by model or layer name."""

from __future__ import annotations

from tarnhouse.models.gold import GOLD_MODELS
from tarnhouse.models.model import Model
from tarnhouse.models.silver import SILVER_MODELS
from tarnhouse.models.staging import VIEWS

TABLE_MODELS = (*SILVER_MODELS, *GOLD_MODELS)
ALL_MODELS = (*VIEWS, *TABLE_MODELS)


class UnknownModelError(ValueError):
    pass


def select_models(*selectors: str) -> list[Model]:
    """Return the table models matching any selector, in dependency order.

    A selector is a model or layer name. A leading `+` includes all upstream models, and a trailing
    `+` includes all downstream models.
    """
    selected: set[Model] = set()
    for selector in selectors:
        name = selector.strip("+")
        matched = {model for model in ALL_MODELS if name in (model.name, model.layer)}
        if not matched:
            raise UnknownModelError(f"No model or layer is named {name!r}")
        selected |= matched
        if selector.startswith("+"):
            selected |= {ancestor for model in matched for ancestor in model.ancestors}
        if selector.endswith("+"):
            selected |= {
                model for model in ALL_MODELS if matched.intersection(model.ancestors)
            }
    tables = (model for model in TABLE_MODELS if model in selected)
    return sorted(tables, key=lambda model: len(model.ancestors))
