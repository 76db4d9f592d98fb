"""Dashboard datasets: filtered analysis for the interactive dashboard and JSON exports for the offline dashboard."""
