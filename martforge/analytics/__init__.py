"""E-commerce event analytics that complement the mart. All expect cleaned events unless noted otherwise."""
