"""lodgeflow.operators"""
