"""The staging and mart models, and the jobs that build them."""
