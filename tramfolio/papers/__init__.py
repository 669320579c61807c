"""Harvested paper metadata: normalisation, the lookup index, and analyses of the corpus."""
