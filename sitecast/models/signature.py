"""Model signature validation: check before scoring that the stored feature views still match the training inputs.

A matching version name is not enough, since some environments allow versions to be overwritten. Each model is therefore
saved with its input types and view definitions, and each published view version records its own for comparison.
"""

from collections.abc import Iterator, Mapping

from sitecast.catalogue.registry import Artifact, Registry
from sitecast.errors import InputsChangedError
from sitecast.features.store import FeatureStore
from sitecast.features.views import FEATURE_SETS
from sitecast.sources.warehouse import Warehouse

SCHEMA_CHANGED = "SCHEMA_CHANGED"
DEFINITION_CHANGED = "DEFINITION_CHANGED"


def check_inputs(
    warehouse: Warehouse, model: Artifact, pinned_versions: Mapping[str, str]
) -> None:
    """Validate a model's manifest against the feature view versions it is about to read, using only metadata.

    Pinning a version other than the one used in training opts into a different definition, so only types must match.

    Raises:
        InputsChangedError: An input is missing, its type has changed, or a view version has been redefined.
    """
    manifest = Registry(warehouse).require(model)
    store = FeatureStore(warehouse)
    feature_set = FEATURE_SETS[manifest["feature_set"]]
    versions = store.published(feature_set.views, pinned_versions)

    expected_types = manifest["input_types"]
    actual_types = {name: expected_types.get(name) for name in feature_set.features}
    for view, version in versions.items():
        stored_types = store.column_types(view, version)
        actual_types |= {name: stored_types.get(name) for name in view.features}
    if schema_changes := list(
        _describe_differences(
            "input",
            expected_types,
            {name: actual_types.get(name) for name in expected_types},
        )
    ):
        raise InputsChangedError(str(model), SCHEMA_CHANGED, schema_changes)

    training_versions = {
        view: version
        for view, version in versions.items()
        if manifest["views"].get(view.name) == version
    }
    definition_changes = [
        difference
        for name, definition in store.definitions(training_versions).items()
        for difference in _describe_differences(
            name, manifest["view_definitions"][name], definition
        )
    ]
    if definition_changes:
        raise InputsChangedError(str(model), DEFINITION_CHANGED, definition_changes)


def _describe_differences(
    prefix: str, expected: Mapping, actual: Mapping
) -> Iterator[str]:
    for key in sorted(expected.keys() | actual.keys()):
        old_value = expected.get(key)
        new_value = actual.get(key)
        if old_value != new_value:
            yield f"{prefix} {key} was {old_value} and is {'missing' if new_value is None else new_value}"
