"""The denormalized user cache and other account views."""
