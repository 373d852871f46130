"""Jobs composed from operators: curation, model training, daily planning and maintenance."""
