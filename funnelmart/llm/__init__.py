"""Operators for preparing large text and vector collections for model training:
fingerprints, packing, language identification, near-duplicate removal, secret
and toxicity scans, sharding, repeated-passage removal and source mixing."""
