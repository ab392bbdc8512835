"""Feed jobs: one module per publication family, each a composition of sources and operators."""
