FROM appointment
