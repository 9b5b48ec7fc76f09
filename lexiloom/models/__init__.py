"""Models trained on word counts: classification, audience segmentation and topic modelling."""
