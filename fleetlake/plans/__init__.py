"""Batch jobs: run parameters, load steps, restartable refresh and fact table maintenance."""
