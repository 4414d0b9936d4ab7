SELECT * FROM $training_dataset
