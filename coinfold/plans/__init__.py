"""Plans: whole pipelines built from the operators."""
