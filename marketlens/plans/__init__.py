"""The revenue, margin, delivery and seller-risk analyses, as DataFrame functions."""
