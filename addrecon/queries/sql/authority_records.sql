-- Each authority record once, with empty text as null.
SELECT DISTINCT * REPLACE (
    nullif(housenumberfirstprefix, '') AS housenumberfirstprefix,
    nullif(housenumberfirstsuffix, '') AS housenumberfirstsuffix,
    nullif(housenumbersecondprefix, '') AS housenumbersecondprefix,
    nullif(housenumbersecondsuffix, '') AS housenumbersecondsuffix,
    nullif(roadname, '') AS roadname, nullif(roadtype, '') AS roadtype,
    nullif(roadsuffix, '') AS roadsuffix, nullif(unittype, '') AS unittype,
    nullif(unitnumberprefix, '') AS unitnumberprefix,
    nullif(unitnumbersuffix, '') AS unitnumbersuffix, nullif(leveltype, '') AS leveltype,
    nullif(levelnumberprefix, '') AS levelnumberprefix, nullif(levelnumber, '') AS levelnumber,
    nullif(levelnumbersuffix, '') AS levelnumbersuffix,
    nullif(addresssitename, '') AS addresssitename, nullif(buildingname, '') AS buildingname,
    nullif(locationdescription, '') AS locationdescription,
    nullif(privatestreetname, '') AS privatestreetname,
    nullif(privatestreettype, '') AS privatestreettype,
    nullif(privatestreetsuffix, '') AS privatestreetsuffix,
    nullif(secondroadname, '') AS secondroadname, nullif(secondroadtype, '') AS secondroadtype,
    nullif(secondroadsuffix, '') AS secondroadsuffix, nullif(suburbname, '') AS suburbname,
    nullif(state, '') AS state, nullif(council, '') AS council,
    nullif(deliverypointbarcode, '') AS deliverypointbarcode,
    nullif(contributorid, '') AS contributorid)
FROM authority_address
