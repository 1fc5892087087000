"""The modelling stage: risk prediction, model explanation and clustering for block groups."""
