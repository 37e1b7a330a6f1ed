"""End-to-end jobs built from the operators: cleaning, features, training, scoring and audits."""
