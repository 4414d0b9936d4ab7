"""Storage locations, lineage and version resolution for models, datasets and feature views."""
