"""DataFrame operators: geography, registry, raw posts, lemmas, features and models."""
