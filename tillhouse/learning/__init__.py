"""Record linkage and models trained on orders and listings."""
