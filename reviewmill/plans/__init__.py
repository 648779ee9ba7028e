"""Pipeline jobs: each reads its inputs, applies operators, validates the result and publishes it."""
